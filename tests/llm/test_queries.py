"""The registered text jobs over whole tables, against plain versions that compare everything with everything."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from marquee.llm import queries
from marquee.llm.chat import formatting_digests

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def read(spark, tables, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]


def digest(text):
    return sha256(text.encode()).hexdigest()


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_ranked_search_equals_scoring_every_document(spark, tables):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    docs = {i: Counter(terms(t)) for i, t in read(spark, tables, "documents", "doc_id", "text")}
    sizes = {i: sum(c.values()) for i, c in docs.items()}
    count, length, holding = sum(n > 0 for n in sizes.values()), sum(sizes.values()), Counter(t for c in docs.values() for t in c)
    want = set()
    for item, text in read(spark, tables, "benchmark", "item_id", "text"):
        scores = Counter()
        for term in set(terms(text)):
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding[term] + 1)))
            for i, own in docs.items():
                if term in own:
                    scores[i] += weight * (10**9 * own[term] // (1000 * own[term] + 20 * (50 + 50 * sizes[i] * count // length)))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:50]
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in queries.benchmark_matches(spark, tables).collect()} == want


def test_passages_go_where_an_earlier_document_has_them(spark, tables):
    docs = {i: SPACED.findall(t or "") for i, t in read(spark, tables, "documents", "doc_id", "text")}
    first = {}
    for i, words in sorted(docs.items()):
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), i)
    want = set()
    for i, words in docs.items():
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < i for k in range(13)}
        want.add((i, len(words), len(gone), digest(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert {tuple(r) for r in queries.passages_removed(spark, tables).collect()} == want
    assert any(r[2] for r in want)


def test_phrases_equal_counting_every_phrase(spark, tables):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in read(spark, tables, "documents", "lang", "text"):
        sizes[lang or "und"] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    want = set()
    for lang, known in counts.items():
        found = {p: a for p, a in known.items() if len(p) > 1 and a >= 10}
        rows = []
        for phrase, a in found.items():
            if any(100 * b >= 50 * a and any(longer[k : k + len(phrase)] == phrase for k in range(len(longer) - len(phrase) + 1))
                   for longer, b in found.items() if len(longer) > len(phrase)):
                continue
            score, k = min((10**6 * a * a // (known[phrase[:k]] * known[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), known[phrase[:k]], known[phrase[k:]]))
        want |= {(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:2000], 1)}
    assert {tuple(r) for r in queries.language_phrases(spark, tables).collect()} == want


def test_contamination_equals_looking_for_every_window(spark, tables):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    windows = defaultdict(set)
    for item, text in read(spark, tables, "benchmark", "item_id", "text"):
        own = words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[at : at + 10])].add(item)
    want = set()
    for i, text in read(spark, tables, "documents", "doc_id", "text"):
        own, hit, items = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(own) - n + 1):
                if found := windows.get(tuple(own[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= found
        want.add((i, len(own), len(hit), len(items), digest(",".join(sorted(map(str, items)))), bool(hit)))
    assert {tuple(r) for r in queries.benchmark_contamination(spark, tables).collect()} == want


def test_similar_documents_have_the_smallest_linked_id(spark, tables):
    sets, holders = {}, defaultdict(list)
    for i, text in read(spark, tables, "documents", "doc_id", "text"):
        own = SPACED.findall((text or "").translate(FOLD))
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    group = {i: i for i in sets}
    shared = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    for _ in range(20):
        for (a, b), both in shared.items():
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                group[a] = group[b] = min(group[a], group[b])
    got = {tuple(r) for r in queries.similar_document_groups(spark, tables).collect()}
    assert got == {(i, len(s), group[i]) for i, s in sets.items()}


def test_urls_are_judged_by_the_longest_rule(spark, tables):
    want = set()
    for page, url in read(spark, tables, "pages", "page_id", "url"):
        host, path = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2], re.S).groups()
        host = host.translate(FOLD)
        fitting = [r for r in queries.URL_RULES if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
        best = max(fitting, key=lambda r: len(r[0]) + len(r[1]), default=None)
        want.add((page, host, path, best and best[0] + best[1], best and best[2]))
    got = {tuple(r) for r in queries.page_verdicts(spark, tables).collect()}
    assert {r[:4] for r in got} == {r[:4] for r in want} and {r for r in got if r[3]} == {r for r in want if r[3]}
    assert {r[4] for r in got} <= {"allow", "block"}


def test_mixture_targets_share_all_words_by_weight(spark, tables):
    docs = {i: (s, len(SPACED.findall(t or ""))) for i, s, t in read(spark, tables, "documents", "doc_id", "source", "text")}
    sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
    weights = {s: 1 + k % 3 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, targets, free = Fraction(sum(sizes.values())), {}, set(sizes)
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        for s in full or free:
            targets[s] = Fraction(3 * sizes[s]) if full else share[s]
            left -= targets[s]
        free -= full or set(free)
    got = {r.doc_id: r for r in queries.source_mixture(spark, tables).collect()}
    assert {i: r["size"] for i, r in got.items()} == {i: n for i, (_, n) in docs.items()}
    taken = Counter()
    for i, r in got.items():
        assert r.source_size == sizes[docs[i][0]] and r.target == pytest.approx(float(targets[docs[i][0]])) and r.taken <= 3 * r["size"]
        taken[docs[i][0]] += r.taken
    assert all(abs(taken[s] - t) <= 0.02 * t + 128 for s, t in targets.items())


def test_conversations_read_back_as_they_were(spark, tables):
    turns = defaultdict(list)
    for conv, turn, role, text in read(spark, tables, "conversations", "conv_id", "turn", "role", "text"):
        key = (turn is not None, turn or 0, role is not None, role or "", text is not None, text or "")
        turns[conv].append((key, role or "", text or ""))
    want = set()
    for conv, own in turns.items():
        own.sort()
        learned = "".join(text for _, role, text in own if role == "assistant")
        want.add((conv, len(own), digest("".join(f"{role}\n{text}\n" for _, role, text in own)), len(learned), digest(learned)))
    got = formatting_digests(spark.read.parquet(f"{tables}/conversations.parquet")).collect()
    assert {tuple(r)[:5] for r in got} == want


def test_corpus_scores_equal_counting_in_all_other_documents(spark, tables):
    docs = {i: SPACED.findall((t or "").translate(FOLD)) for i, t in read(spark, tables, "documents", "doc_id", "text")}
    grams = lambda words: Counter(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    own = {i: grams(w) for i, w in docs.items()}
    whole, total = Counter(), sum(map(len, docs.values()))
    for counts in own.values():
        whole.update(counts)
    for r in queries.document_corpus_scores(spark, tables).collect():
        words, other, logs, steps = docs[r.doc_id], lambda g: whole[g] - own[r.doc_id][g], [], 0
        for at in range(len(words)):
            score = (0.4 if at == 0 else 1) * max(other((words[at],)), 0.5) / max(1, total - len(words))
            last = 0
            for n in range(2, min(3, at + 1) + 1):
                gram = tuple(words[at - n + 1 : at + 1])
                last = other(gram)
                score = last / other(gram[:-1]) if last else 0.4 * score
            steps += not last
            logs.append(math.log(score))
        assert r.n_words == len(words) and r.n_backed_off == steps
        assert r.score == (pytest.approx(sum(logs) / len(logs)) if logs else None)


def test_most_nearest_vectors_are_found(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    rows = [(i, v) for i, v in read(spark, tables, "embeddings", "vec_id", "embedding") if v]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    got = defaultdict(set)
    for r in queries.nearest_embeddings(spark, tables).collect():
        got[r.query_id].add(r.vec_id)
    asked = np.flatnonzero(ids % 50 == 0)
    near = vectors[asked] @ vectors.T
    near[np.arange(len(asked)), asked] = -2
    right = sum(len(got[ids[q]] & set(ids[np.argsort(-row, kind="stable")[:5]])) for q, row in zip(asked, near))
    assert right >= 0.9 * 5 * len(asked)


def test_held_out_languages_and_toxic_documents_are_recognised(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    known = dict(read(spark, tables, "documents", "doc_id", "lang"))
    languages = [r for r in queries.document_languages(spark, tables).collect() if r.held_out]
    assert {r.doc_id for r in languages} == {i for i in known if held_out(i, 3, 1)}
    assert sum(r.lang_pred == known[r.doc_id] for r in languages) >= 0.98 * len(languages)
    toxic = dict(read(spark, tables, "labels", "doc_id", "toxic"))
    judged = queries.document_toxicity(spark, tables).collect()
    assert len(judged) == len(known) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.held_out == held_out(r.doc_id, 5, 0) for r in judged)
    right, wrong = ([r.predicted for r in judged if r.held_out and toxic.get(r.doc_id) == label] for label in (1, 0))
    assert sum(right) >= 0.5 * len(right) and sum(wrong) <= 0.02 * len(wrong)
