"""Delete runs of lines that stand earlier already, in another document or the same, with DataFrame functions only.

The lines of all documents form sequences of line numbers, and every line starts a suffix.
Suffixes are grouped by their first line, then by their first 2, 4, 8 ... lines: a step joins
each group's name with the name of the group 2^k lines on. Such a group is an interval of the
suffix array, all suffixes with a common prefix of that length. It is named by its earliest
suffix, the original; the order inside an interval never matters and isn't made. Suffixes
alone in their group drop out, so the steps run over repeated lines only.

A run of lines is a copy if it has ``min_words`` words or more and an earlier suffix begins
with it. Every such run is covered by its shortest parts of that many words, so only those are
looked up, each by the two intervals that cover it. Later copies are deleted line by line.

Words are runs of characters between white space, so indentation and padding never count. In
scripts written without blanks, two Chinese or Japanese characters, or five of a Southeast
Asian script, count as a word.

Documents are ordered by id, then by a hash of their text. Blank lines don't count and go with
a text that loses lines. Rows with equal id and text are one document and are treated alike.
A line said over and over is a run that begins one line earlier too, so only the first one stays.
Null and empty texts stay as they are. A text may lose all lines and is then empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.files import stored

_SPACE = " \t\r\f\v\u00a0\u3000"
#: Plain ranges, since a regular expression tests them much faster than names of scripts.
_EAST = r"\u2E80-\u2FFF\u3001-\u9FFF\uF900-\uFAFF\uFF00-\uFFFF\x{20000}-\x{3FFFF}"
_SOUTHEAST = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"
_OTHER = (r"!-\u009F\u00A1-\u0DFF\u0F00-\u0FFF\u10A0-\u177F\u1800-\u2E7F\uA000-\uF8FF\uFB00-\uFEFF"
          r"\x{10000}-\x{1FFFF}\x{40000}-\x{10FFFF}\x00-\x08\x0E-\x1F")
_WORD = rf"[{_OTHER}]+|[{_EAST}]{{1,2}}|[{_SOUTHEAST}]{{1,5}}"


def _lines(text: str) -> Column:
    return F.filter(F.split(F.col(text), "\n"), lambda line: F.ltrim(line, F.lit(_SPACE)) != "")


def _shortest_runs(min_words: int) -> Column:
    """(first, lines) of the shortest runs with enough words from each line on, and up to each
    line, among a document's repeated lines (pos, words)."""
    def until_enough(sign: int):
        def run(line: Column, k: Column) -> Column:
            # Words and lines so far; a gap between lines ends the run short of its words.
            state = F.aggregate(F.sequence(F.lit(0), F.lit(min_words - 1)), F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")),
                                lambda s, j: F.when((s.words < min_words) & (s.lines == j) & (F.get("lines_", k + sign * j).pos == line.pos + sign * j),
                                                    F.struct((s.words + F.get("lines_", k + sign * j).words).alias("words"),
                                                             (s.lines + 1).alias("lines"))).otherwise(s))
            first = line.pos if sign > 0 else line.pos - state.lines + 1
            return F.when(state.words >= min_words, F.struct(first.alias("first"), state.lines.alias("lines")))
        return run

    both = F.concat(F.transform("lines_", until_enough(1)), F.transform("lines_", until_enough(-1)))
    return F.array_distinct(F.filter(both, lambda r: r.isNotNull()))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 30) -> DataFrame:
    """Per document that holds later copies: doc (a hash of id and text) and copied, the numbers
    of their lines, not counting blank ones."""
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.posexplode(_lines(text_col)).alias("pos", "line"))
    lines = lines.select("id", "doc", "pos", F.xxhash64("line").alias("name"),
                         F.regexp_count("line", F.lit(_WORD)).alias("words"))
    often = lines.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    lines = stored(lines.join(often, "name"), "repeated-lines")
    runs = stored(lines.groupBy("id", "doc").agg(F.sort_array(F.collect_set(F.struct("pos", "words"))).alias("lines_"))
                  .select("id", "doc", F.explode(_shortest_runs(min_words)).alias("run")).select("id", "doc", "run.*"), "runs")
    longest = runs.agg(F.max("lines")).first()[0] or 0
    suffixes, found, size = lines.select("id", "doc", "pos", "name").distinct(), None, 1
    while size <= longest:
        ends = suffixes.select("doc", F.col("pos").alias("second"), F.col("name").alias("next"))
        own = (runs.where(F.col("lines").between(size, 2 * size - 1))
               .withColumn("pos", F.col("first")).withColumn("second", F.col("first") + F.col("lines") - size)
               .join(suffixes.drop("id"), ["doc", "pos"]).join(ends, ["doc", "second"])
               .select("id", "doc", "first", "lines", "name", "next"))
        found = own if found is None else found.union(own)
        if 2 * size <= longest:
            ahead = Window.partitionBy("doc").orderBy("pos").rangeBetween(size, size)
            pairs = suffixes.withColumn("next", F.first("name").over(ahead)).where("next is not null")
            groups = (pairs.groupBy("name", "next").agg(F.count("*").alias("n"), F.min(F.struct("id", "doc", "pos")).alias("original"))
                      .where("n > 1").select("name", "next", F.xxhash64("original").alias("longer")))
            suffixes = stored(pairs.join(groups, ["name", "next"]).select("id", "doc", "pos", F.col("longer").alias("name")), "suffixes")
        size *= 2
    if found is None:
        return lines.select("doc", F.array("pos").alias("copied")).limit(0)
    place = F.struct("id", "doc", "first")
    originals = found.groupBy("name", "next", "lines").agg(F.min(place).alias("original"))
    return (found.join(originals, ["name", "next", "lines"]).where(place != F.col("original"))
            .select("doc", F.explode(F.sequence("first", F.col("first") + F.col("lines") - 1)).alias("pos"))
            .groupBy("doc").agg(F.collect_set("pos").alias("copied")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 30) -> DataFrame:
    """All documents with all their columns, their texts without later copies, and n_removed,
    the number of lines deleted."""
    copied = repeated_lines(docs, id_col, text_col, min_words).toDF("copy_in_", "copied_")
    left = F.filter(_lines(text_col), lambda line, k: ~F.array_contains("copied_", k))
    text = F.when(F.col("copied_").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")).alias(text_col)
    return docs.join(copied, F.xxhash64(id_col, text_col) == F.col("copy_in_"), "left").select(
        *(text if c == text_col else F.col(c) for c in docs.columns if c != "n_removed"),
        F.coalesce(F.size("copied_"), F.lit(0)).alias("n_removed"))
