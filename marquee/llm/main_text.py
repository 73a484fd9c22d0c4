"""Main text of web pages, found by a conditional random field over text blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.crf import ChainModel, train_chain
from marquee.llm.dom_blocks import blocks_of, features
from marquee.llm.labelled_pages import labelled_pages


def learn_main_text(pages: Iterable[str] | None = None) -> ChainModel:
    """Train on pages whose elements carry ``data-main`` labels; by default on generated example pages."""
    parsed = [blocks_of(page) for page in (labelled_pages() if pages is None else pages)]
    parsed = [blocks for blocks in parsed if blocks]
    return train_chain([[features(b) for b in blocks] for blocks in parsed], [[int(bool(b.main)) for b in blocks] for blocks in parsed])


def main_text(html: str | None, model: ChainModel) -> str:
    """The blocks of main text, one per line; empty for null or empty pages and pages without any."""
    blocks = blocks_of(html)
    return "\n".join(b.text for b, main in zip(blocks, model.decode([features(b) for b in blocks])) if main)


def main_text_of(html: Column, model: ChainModel) -> Column:
    """Main text for a column of whole pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page, model) for page in pages], dtype="object")

    return extract(html)
