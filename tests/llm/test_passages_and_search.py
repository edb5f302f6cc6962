"""Periodic runs, byte-level tokens and ranked search on small made-up rows, against plain versions."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest
import tiktoken

from blotter.llm import byte_bpe, duckdb_sql, jobs, lexical_search, periodic_runs

DOCS = "doc_id bigint, text string, runs string, ids string, score string, rank string"

#: Null ids and texts, no words, white space beyond ASCII, repeated rows. All made up.
ODD = [(None, "alone here"), (1, None), (2, ""), (3, " \n\t "), (4, "?!"), (5, "One"), (5, "One"), (5, "Two words"),
       (7, "Ünïcode — déjà vu\x1c 'quoted' İ Σας  x"), (None, None)]


def make(spark, rows):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], DOCS)


def plain_runs(words, repeats=4, least=6):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, repeats * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words, runs):
    gone = {k for s, n, p in runs for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def repeating_texts(seed, count):
    pick = random.Random(seed)
    for _ in range(count):
        words = [f"w{pick.randrange(pick.choice([1, 2, 3, 80]))}" for _ in range(pick.randrange(150))]
        if words and pick.random() < 0.7:
            a, period = pick.randrange(len(words)), pick.randrange(1, 12)
            words[a:a] = (words[a:a + period] * 30)[:pick.randrange(150)]
        yield pick.choice([" ", "\n", " \t"]).join(words)


def test_runs_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_CHUNK_BYTES", 3000)
    rows = [*ODD, *((k, text) for k, text in enumerate(repeating_texts(1, 300), 100)), (9, "Aa aA " * 5000), (10, "so " * 20000)]
    found = periodic_runs.collapse_runs(make(spark, rows)).collect()

    def expected(text):
        words = (text or "").encode().split()
        runs = [(0, len(words), 1 if len(set(words)) == 1 else 2)] if len(words) > 9000 else plain_runs(words)
        return runs, plain_collapse([w.decode() for w in words], runs)
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(
        (str(i), *expected(text)) for i, text in rows)
    assert periodic_runs.collapse_runs(make(spark, [])).count() == 0


@pytest.mark.parametrize("others", range(5))
def test_equal_distances_without_a_run(others):
    """A word that comes back at equal distances, though nothing repeats, after so many other words."""
    text = np.array([1, 2, 1, 3, 1, 4, 1, 5])
    assert periodic_runs.find_runs([np.arange(10, 10 + others), text]).shape == (0, 4)


@pytest.mark.parametrize("top", [2, 5, 64])
def test_grammar_compares_places_exactly(monkeypatch, top):
    monkeypatch.setattr(periodic_runs, "_SMALLEST_TOP", top)
    random_ = np.random.default_rng(top)
    for letters in (1, 2, 3, 20):
        text = random_.integers(0, letters, 300)
        symbols = periodic_runs.mix(np.concatenate([[98], text, [99]]).astype(np.uint64) + np.uint64(1))
        levels = periodic_runs.compress(symbols)
        a, b = np.sort(random_.integers(1, 301, (2, 500)), axis=0)
        a, b = a[a < b], b[a < b]
        for forward, step in ((True, 1), (False, -1)):
            found = periodic_runs.common_length(levels, a, b, forward)
            for i, j, n in zip(a.tolist(), b.tolist(), found.tolist()):
                assert all(symbols[i + step * k] == symbols[j + step * k] for k in range(n))
                assert symbols[i + step * n] != symbols[j + step * n]


PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_byte_tokens_equal_the_public_encoder(spark, ranks):
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(2)
    parts = ["'", "s", "t", "r", "e", "v", "m", "l", "d", "S", " ", "  ", "\n", "\t", "1", "٣", "é", "中", "!", "''", "😀", "\xa0", "́",
             "\x1c", "ab", "\U00010d4a", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(3000)]
    every = "".join(chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and not 0x20000 <= c < 0xE0000)
    rows = [*ODD, *enumerate(texts, 100), (8, "a" * 50000), (9, "xyz" * 9000), (10, every)]
    encoded = byte_bpe.encode_texts(make(spark, rows), ranks)
    found = byte_bpe.decode_texts(encoded, ranks).collect()
    assert len(found) == len(rows)
    known = {(i, text or ""): plain.encode_ordinary(text or "") for i, text in rows}
    for row in found:
        text = bytes(row.decoded).decode()
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == known[row.doc_id, text] and row.n_tokens == len(ids)
        starts = np.frombuffer(row.token_starts, "<u4").tolist()
        assert starts == np.cumsum([0, *(len(plain.decode_single_token_bytes(i)) for i in ids)])[:-1].tolist()
    assert byte_bpe.decode_texts(byte_bpe.encode_texts(make(spark, []), ranks), ranks).count() == 0


def plain_ranking(docs, items):
    con = duckdb.connect()
    for name, columns, rows in (("documents", "doc_id BIGINT, text VARCHAR", docs), ("benchmark", "item_id BIGINT, text VARCHAR", items)):
        con.execute(f"CREATE TABLE {name} ({columns})")
        if rows:
            con.executemany(f"INSERT INTO {name} VALUES (?, ?)", rows)
    return sorted(con.execute(duckdb_sql.LEXICAL_SEARCH_SQL).fetchall())


@pytest.mark.parametrize("at_once", [1000, 7])
def test_search_equals_scoring_all(spark, monkeypatch, at_once):
    """Common and rare words, copies with equal scores, long texts and queries of several blocks."""
    monkeypatch.setattr(lexical_search, "_QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "_BLOCK_BYTES", 20_000)
    pick = random.Random(3)

    def text(words):
        return " ".join(f"W{int(pick.paretovariate(0.6)) % 4000}" for _ in range(words))
    docs = [(k, text(pick.choice([1, 5, 60, 300]))) for k in range(700)] + [(k, "same words W1 w2 W3") for k in range(900, 1000)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, text(40000)), (2004, "Ünï Ünï ünï")]
    items = [(k, text(pick.choice([1, 10, 50]))) for k in range(25)] + [(50, None), (51, "..."), (52, "unheard of"), (53, "w1 same W1"), (54, "Ünï")]
    found = lexical_search.search_documents(make(spark, docs).repartition(3), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items)


def test_search_without_rows(spark):
    items = spark.createDataFrame([(1, "one"), (1, "One"), (None, "one")], "item_id bigint, text string")
    assert lexical_search.search_documents(make(spark, []), items).count() == 0
    assert lexical_search.search_documents(make(spark, ODD), items.limit(0)).count() == 0
    found = lexical_search.search_documents(make(spark, ODD), items).collect()
    assert sorted(((r.item_id, r["rank"], r.doc_id) for r in found), key=str) == sorted(
        [(1, 1, 5), (1, 2, 5), (1, 1, 5), (1, 2, 5), (None, 1, 5), (None, 2, 5)], key=str)


def test_search_over_the_shared_tables(spark, sf0001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf0001}/{name}.parquet'")
    found = jobs.documents_for_benchmark(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(duckdb_sql.LEXICAL_SEARCH_SQL).fetchall())
