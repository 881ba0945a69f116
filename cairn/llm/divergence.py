"""Compares the vocabularies of the sources of each language, term by term and source by source.

The vocabulary of a language is a table with a column of counts for each source.  Terms
with the same counts everywhere are one row of it with a weight.  Its rows are put in an
order that brings equal counts together, and each column is held as runs of one count.
Two sources are compared by laying their runs over each other: between two ends of runs
all terms add the same, so one computation serves the whole stretch.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import work_dir

#: Shares are whole numbers of this part of 1.
UNIT = 1_000_000_000
#: Different terms that a task holds before it hands their counts on.
_HELD_TERMS = 400_000
#: Counts of a part of the vocabulary that one task lays out.
_CELLS = 4_000_000
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])
_COMPARED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])

#: The same report over a table ``documents``, as a plain comparison of all terms.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
words AS (SELECT d, lang, source, unnest(terms) AS term FROM docs),
vocabulary AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT lang, source, term, count(w.d) AS n
  FROM sources JOIN vocabulary USING (lang) LEFT JOIN words w USING (lang, source, term) GROUP BY ALL),
shares AS (
  SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p FROM counts),
whole AS (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL),
whole_shares AS (
  SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang)) AS q FROM whole),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL) v
  ON v.lang = a.lang AND v.source = a.source AND v.item = b.source),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value
  FROM shares s JOIN whole_shares w USING (lang, term) WHERE s.n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM (FROM pairs UNION ALL FROM terms) QUALIFY part = 'pair' OR rank <= 200
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    n_held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in held.items():
            n = len(occurrences)
            columns = [[lang] * n, [source] * n, list(occurrences), list(occurrences.values()), [documents[term] for term in occurrences]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COUNTED.types)], schema=_COUNTED)

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = _TERM.findall(text.as_py().lower())
            occurrences, documents = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            n_held -= len(occurrences)
            occurrences.update(terms)
            documents.update(set(terms))
            n_held += len(occurrences)
            if n_held >= _HELD_TERMS:
                yield from counted()
                held.clear()
                n_held = 0
    yield from counted()


def _runs(counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal counts start, and the share of a term in each run."""
    starts = np.flatnonzero(np.concatenate(([True], counts[1:] != counts[:-1])))
    values, of = np.unique(counts[starts], return_inverse=True)
    shares = np.array([1 + UNIT * (int(n) + 1) // total for n in values], np.int64)
    return starts, shares[of]


def _compare_sources(key: tuple, sources: pa.Table, rows: pa.Table) -> pa.Table:
    """What the terms of one part of a vocabulary add to the divergence of all pairs of sources."""
    if not rows.num_rows or not sources.num_rows:
        return _COMPARED.empty_table()
    names, totals = sources["source"].to_pylist(), sources["total"].to_pylist()
    lists = rows["counts"].combine_chunks()
    cells = lists.flatten()
    column = np.asarray(pa.compute.index_in(cells.field("source"), pa.array(names)))
    table = np.zeros((len(names), rows.num_rows), np.int64)
    table[column, np.repeat(np.arange(rows.num_rows), np.diff(np.asarray(lists.offsets)))] = np.asarray(cells.field("n"))
    # the emptiest columns decide first, so that their zeros stay together
    order = np.lexsort(table[np.argsort(-np.count_nonzero(table, axis=1), kind="stable")])
    passed = np.concatenate(([0], np.cumsum(rows["terms"].to_numpy()[order])))
    columns = [_runs(counts[order], total) for counts, total in zip(table, totals)]
    found = []
    for i, (starts, shares) in enumerate(columns):
        for j in range(i):
            other_starts, other_shares = columns[j]
            cuts = np.union1d(starts, other_starts)
            lengths = np.diff(passed[np.append(cuts, len(order))])
            p = shares[np.searchsorted(starts, cuts, "right") - 1]
            q = other_shares[np.searchsorted(other_starts, cuts, "right") - 1]
            apart = (p - q) ** 2
            found += [(key[0].as_py(), names[i], names[j], int((apart // q * lengths).sum())), (key[0].as_py(), names[j], names[i], int((apart // p * lengths).sum()))]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found), _COMPARED.types)], schema=_COMPARED) if found else _COMPARED.empty_table()


def _share(count: str, total: str) -> Column:
    return 1 + F.expr(f"({UNIT} * (CAST({count} AS DECIMAL(20, 0)) + 1)) DIV {total}")


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How the sources of each language differ, for ``docs`` (text, lang, source).

    Terms are runs of letters A-Z, in lower case, and of all characters outside ASCII.
    A language's vocabulary is what ``least_docs`` of its documents hold.  With p the
    smoothed share of a term in one place and q that in another, in billionths, the term
    adds (p - q)^2 / q, rounded down.  Rows of part ``pair`` give that sum over the
    vocabulary from a ``source`` to each other source of the language; rows of part
    ``term`` the ``most_terms`` terms that set the source apart from its whole language
    by being commoner there.  ``rank`` orders each part by value and item.

    Missing texts, languages and sources are empty ones.  Sources without terms are
    compared like the others; where a language has no vocabulary, all pairs have 0.
    """
    spark = docs.sparkSession
    at = work_dir(spark, "divergence")
    read = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    texts = docs.select(read("lang"), read("source"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long").repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
    terms.where(F.col("docs") >= least_docs).drop("docs").write.parquet(f"{at}/terms")
    terms = spark.read.parquet(f"{at}/terms")

    cells = terms.select("lang", "term", "lang_n", F.inline("counts"))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.sum("lang_n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    sources = sources.select("lang", "source", (F.coalesce("n", F.lit(0)) + F.col("size")).alias("total"), (F.col("lang_total") + F.col("size")).alias("lang_total"))
    sources.write.parquet(f"{at}/sources")
    sources = spark.read.parquet(f"{at}/sources")

    widest = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    parts = 1 + terms.count() * widest // _CELLS
    rows = terms.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms")).withColumn("part", F.pmod(F.xxhash64("counts"), F.lit(parts)))
    known = sources.where("total IS NOT NULL").select("lang", "source", "total", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("part"))
    compared = known.groupBy("lang", "part").cogroup(rows.groupBy("lang", "part")).applyInArrow(_compare_sources, "lang string, source string, item string, value long")
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    apart = cells.join(sources, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")}).where("p > q")
    apart = apart.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), F.expr("((p - q) * (p - q)) DIV q").alias("value"))
    ranked = lambda found: found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)"))
    return ranked(pairs).unionByName(ranked(apart).where(F.col("rank") <= most_terms))
