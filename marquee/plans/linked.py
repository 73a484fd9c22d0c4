"""The catalog as linked tables of titles, people, credits and genres."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.fields import strip_space
from marquee.sources.folders import stored
from marquee.sources.store import SnapshotFolder

_SINGLE_VALUED = ["movies", "year_from", "year_to", "rating", "plot", "votes", "runtime", "gross"]
_NAMES_PER_TASK = 1_000_000


def with_lasting_ids(names: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` with the distinct ``name`` values that it lacks, which get ids after its greatest ``id``.

    New names are numbered within hash parts, whose numbers interleave, so no
    task sorts all names. The same names always get the same ids, also when a
    lost executor's work is repeated.
    """
    new = stored(names.select("name").distinct().join(known, "name", "left_anti"))
    last = known.agg(F.max("id")).first()[0] or 0
    parts = new.count() // _NAMES_PER_TASK + 1
    numbered = new.withColumn("_part", F.pmod(F.xxhash64("name"), F.lit(parts)))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("name")) - 1
    return known.select("id", "name").unionByName(numbered.select((F.lit(last) + place * parts + F.col("_part") + 1).cast("bigint").alias("id"), "name"))


def credit_positions(catalog: DataFrame) -> DataFrame:
    """``movies``, ``role``, ``person`` and ``position`` of everybody credited in a title.

    Names are trimmed; NULL, blank and repeated ones are skipped and not
    counted. With several rows of a title the smallest position counts.
    """

    def people(column: str) -> DataFrame:
        names = F.filter(F.transform(column, strip_space), lambda name: name != "")
        return catalog.select("movies", F.posexplode(F.array_distinct(names)).alias("place", "person"))

    listed = people("directors").withColumn("role", F.lit("director")).unionByName(people("stars").withColumn("role", F.lit("star")))
    return listed.groupBy("movies", "role", "person").agg((F.min("place") + 1).alias("position"))


class LinkedTables:
    """Publications of the linked tables below one folder.

    Each publication writes its tables to a folder of its own. A list of them
    is written last, and readers take their tables from the newest complete
    list, so they never see tables of two loads together. For one writer at a
    time.
    """

    def __init__(self, folder: SnapshotFolder):
        self.lists = SnapshotFolder(folder.spark, f"{folder.root}/lists")
        self.root, self.spark = folder.root, folder.spark

    def read(self, name: str) -> DataFrame | None:
        """``titles``, ``people``, ``credits`` or ``genres`` as last published; None before the first time.

        ``title_ids`` has the ids of all titles that were ever published.
        """
        number = self.lists.current()
        if number is None:
            return None
        tables = self.spark.read.parquet(self.lists.path(number))
        return self.spark.read.parquet(f"{self.root}/{tables.where(F.col('name') == name).first()['folder']}")

    def publish(self, catalog: DataFrame) -> DataFrame:
        """Publish a catalog with typed columns and return its credits.

        Rows without a title are left out. Titles and people keep the ids of
        earlier publications, also after a time without credits.
        """
        catalog = stored(catalog.where("movies is not null"))
        nobody = self.spark.createDataFrame([], "id BIGINT, name STRING")
        earlier_titles, earlier_people = self.read("title_ids"), self.read("people")
        positions = stored(credit_positions(catalog))
        titles = with_lasting_ids(catalog.select(F.col("movies").alias("name")), nobody if earlier_titles is None else earlier_titles)
        people = with_lasting_ids(positions.select(F.col("person").alias("name")),
                                  nobody if earlier_people is None else earlier_people.withColumnRenamed("person_id", "id"))

        publication = uuid4().hex
        folders = {name: f"{name}/{publication}" for name in ("title_ids", "people", "titles", "credits", "genres")}

        def write(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{self.root}/{folders[name]}")
            return self.spark.read.parquet(f"{self.root}/{folders[name]}")

        title_ids = write("title_ids", titles).toDF("title_id", "movies")
        people = write("people", people.withColumnRenamed("id", "person_id"))
        write("titles", catalog.select(*_SINGLE_VALUED).join(title_ids, "movies").select("title_id", *_SINGLE_VALUED))
        genres = catalog.select("movies", F.explode(F.split("genre", ",")).alias("genre")).select("movies", strip_space("genre").alias("genre"))
        write("genres", genres.where("genre != ''").distinct().join(title_ids, "movies").select("title_id", "genre"))
        credits = positions.join(title_ids, "movies").join(people.withColumnRenamed("name", "person"), "person")
        write("credits", credits.select("title_id", "movies", "role", "position", "person_id", "person"))
        self.lists.write(self.spark.createDataFrame(list(folders.items()), "name STRING, folder STRING"))
        return self.read("credits")
