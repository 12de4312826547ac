"""Personal data in texts: known formats, and identifiers found by the words before them.

Emails, IP addresses, payment cards and phone numbers are matched by their format. They are also
the seeds of a search for identifiers that no format covers: a word that mostly stands before known
identifiers is a pattern, what else it introduces is probably an identifier too, and those point to
further patterns. Patterns and instances form a graph whose scores are refined until they settle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.storage import written

# In order of precedence. Runs are possessive and start only where a run begins, or where the last
# match ended, so that long runs of one kind of character take one pass.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED = "id"
# A sign that every match holds; most texts lack it and need no search.
SIGNS = {"email": "@", "phone": "+"}
KINDS = [*FORMATS, DISCOVERED]

# Any word with a digit may be an identifier.
_CANDIDATE = r"(?<![\p{L}\p{N}_-])[\p{L}_-]*+[0-9][\p{L}\p{N}_-]*+"
# Read backwards from a match, so that any distance takes one pass.
_WORD_BACKWARDS = r"^[^\p{L}\p{N}]*+(\p{L}++)"
_MASK = "\u0001"

MIN_INSTANCES = 3
MIN_SCORE = 0.5
# Scores are final when none has risen by more than this.
TOLERANCE = 0.001


def _may_hold(kind: str) -> Column:
    """Whether ``text`` has the sign, or else a digit, that every match of the kind holds."""
    return F.col("text").contains(SIGNS[kind]) if kind in SIGNS else F.col("text").rlike("[0-9]")


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's format is one."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.call_function("luhn_check", F.regexp_replace(match, "[ -]", ""))
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def running_sums(numbers: Column, block: int = 256) -> Column:
    """The sum up to each element of an array<int>, in blocks so that long arrays stay cheap."""
    def sums(part: Column, start: Column) -> Column:
        grown = F.aggregate(part, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
        return F.slice(grown, 2, F.size(part))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block))
    blocks = F.transform(starts, lambda start: F.slice(numbers, start, block))
    totals = F.transform(blocks, lambda part: F.aggregate(part, F.lit(0), lambda total, n: total + n))
    before = F.concat(F.array(F.lit(0)), F.when(F.size(totals) > 1, sums(totals, F.lit(0))).otherwise(F.array(F.lit(0))))
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), sums))


def _with_matches(rows: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Adds column ``kind``: array of (start, rank, end, value, word) for each match in ``text``.

    ``word`` is the last word before the match, in lower case, if nothing but signs is between.
    """
    found = F.regexp_extract_all(F.col("text"), F.lit(pattern), F.lit(0))
    rows = rows.withColumn("_values", F.when(_may_hold(kind), found).otherwise(F.array().cast("array<string>")))
    rows = rows.withColumn("_gaps", F.when(F.size("_values") > 0, F.slice(
        F.split(F.col("text"), pattern, -1), 1, F.size("_values"))))
    rows = rows.withColumn("_ends", F.when(F.size("_values") > 0, running_sums(F.zip_with(
        "_gaps", "_values", lambda gap, value: F.char_length(gap) + F.char_length(value)))))
    word = lambda gap: F.lower(F.reverse(F.regexp_extract(F.reverse(gap), _WORD_BACKWARDS, 1)))
    matches = F.transform(F.arrays_zip("_gaps", "_values", "_ends"), lambda m: F.struct(
        (m["_ends"] - F.char_length(m["_values"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
        m["_ends"].alias("end"), m["_values"].alias("value"), word(m["_gaps"]).alias("word")))
    return rows.withColumn(kind, F.filter(matches, lambda m: _valid(kind, m["value"]))).drop("_values", "_gaps", "_ends")


def _replace(rows: DataFrame, pattern: str, where: Column, keep: Callable[[Column], Column],
             new: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with ``new(match)`` in ``text`` for each match that ``keep(match)`` does not spare.

    Only texts that fulfil ``where`` are taken apart. Each call is a projection of its own, so that
    a text is never computed again for each of its uses in the next one.
    """
    text = F.col("text")
    # The text after the last match has none of its own.
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.concat(gap, F.when(match.isNull(), "").when(keep(match), match)
                                                   .otherwise(new(match))))
    return rows.withColumn("text", F.when(where, F.array_join(parts, "")).otherwise(text))


def _row_key() -> Column:
    """Names a row by its id and text, so that a repeated id does no harm."""
    return F.xxhash64("doc_id", "text")


def _scanned(docs: DataFrame) -> DataFrame:
    """(row_key, doc_id, base, candidates): matches of known formats, and other words with digits."""
    rows = docs.select(_row_key().alias("row_key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in FORMATS.items():
        rows = _with_matches(rows, kind, pattern)
    rows = rows.withColumn("base", F.array_sort(F.flatten(F.array_compact(F.array(*FORMATS)))))
    # Blank out what the known formats have found, at its old length.
    for kind, pattern in FORMATS.items():
        rows = _replace(rows, pattern, F.size(kind) > 0, lambda match, kind=kind: ~_valid(kind, match),
                        lambda match: F.repeat(F.lit(_MASK), F.char_length(match)))
    rows = _with_matches(rows, DISCOVERED, _CANDIDATE)
    return rows.select("row_key", "doc_id", "base", F.col(DISCOVERED).alias("candidates"))


def _patterns(scan: DataFrame, docs: DataFrame) -> DataFrame:
    """(word, score) of the words that mostly stand before identifiers.

    A word's score is the share of its occurrences in the whole corpus that introduce an
    identifier, each weighted by that identifier's own score. Known formats score 1; another
    instance scores as its best pattern. A pattern needs several different instances.
    """
    seen = (scan.select(F.inline("base")).select("word", "value", F.lit(1.0).alias("score"))
            .unionByName(scan.select(F.inline("candidates")).select("word", "value", F.lit(0.0).alias("score"))))
    edges = written(seen.filter("word != ''").groupBy("word", "value")
                    .agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("score")), "instances")
    # Counted before the join, so that only one row per word and task is shuffled. A semi join would
    # be moved below the count.
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).groupBy("word").count()
    enough = edges.groupBy("word").agg(F.count(F.lit(1)).alias("values")).filter(F.col("values") >= MIN_INSTANCES)
    totals = written(words.join(enough.select("word"), "word"), "word-counts")
    # Words that are no pattern even if all they introduce are identifiers play no part.
    possible = (edges.groupBy("word").agg(F.sum("n").alias("most")).join(totals, "word")
                .filter(F.col("most") >= MIN_SCORE * F.col("count")).select("word"))
    edges = written(edges.join(possible, "word", "left_semi"), "instances")
    patterns, rise = docs.sparkSession.createDataFrame([], "word string, score double"), 1.0
    # Scores only rise, and never above 1, so this ends.
    while rise > TOLERANCE:
        scored = edges.groupBy("word").agg(
            F.sum(F.col("n") * F.col("score")).alias("hits"),
            F.count(F.when(F.col("score") >= MIN_SCORE, 1)).alias("values"))
        before = patterns.select("word", F.col("score").alias("before"))
        patterns = written(scored.join(totals, "word").withColumn("score", F.col("hits") / F.col("count"))
                           .filter((F.col("score") >= MIN_SCORE) & (F.col("values") >= MIN_INSTANCES))
                           .join(before, "word", "left")
                           .select("word", "score", (F.col("score") - F.coalesce("before", F.lit(0.0))).alias("rise")),
                           "patterns")
        rise = patterns.agg(F.max("rise")).first()[0] or 0.0
        if rise > TOLERANCE:
            best = edges.drop("score").join(patterns, "word").groupBy("value").agg(F.max("score").alias("best"))
            edges = written(edges.join(best, "value", "left").select(
                "word", "value", "n", F.greatest("score", F.coalesce("best", F.lit(0.0))).alias("score")), "instances")
    return patterns


def _discovered(scan: DataFrame, docs: DataFrame) -> DataFrame:
    """(row_key, found): the candidates that a pattern introduces, for texts that have any."""
    spans = scan.select("row_key", F.inline("candidates"))
    return written(spans.join(_patterns(scan, docs).select("word"), "word").groupBy("row_key")
                   .agg(F.collect_set(F.struct("start", "rank", "end", "value", "word")).alias("found")), "discovered")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, n_id, base_spans, spans) of each document.

    Spans are ``kind:start:end`` in code points, the end exclusive, by start and then kind;
    ``base_spans`` has the known formats, ``spans`` also the discovered identifiers, of kind
    ``id``. Missing and empty texts have none. Repeated rows each get their result; other columns
    play no part.
    """
    scan = written(_scanned(docs), "personal-data")
    rows = scan.join(_discovered(scan, docs), "row_key", "left")
    every = F.array_sort(F.concat("base", F.coalesce("found", F.filter("base", lambda _: F.lit(False)))))
    count = lambda kind: F.size(F.filter(every, lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return rows.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                       _listed(F.col("base")).alias("base_spans"), _listed(every).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with each span, in ascending order, replaced by its kind in brackets.

    Of spans that overlap, the first gives its kind and all their characters go.
    """
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["end"]
        between = F.substring(text, done["end"] + 1, F.greatest(span["start"] - done["end"], F.lit(0)))
        label = F.when(apart, F.element_at(labels, span["rank"] + 1)).otherwise("")
        return F.struct(F.concat(done["text"], between, label).alias("text"),
                        F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), step,
                       lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.char_length(text))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets.

    No character of a span that ``find_personal_data`` reports is left. Missing texts stay missing.
    """
    found = _discovered(written(_scanned(docs), "personal-data"), docs)
    rows = (docs.select(F.struct("*").alias("document"), "text", _row_key().alias("row_key"))
            .join(found.select("row_key", "found"), "row_key", "left"))
    for kind, pattern in FORMATS.items():
        rows = _with_matches(rows, kind, pattern)
    rows = rows.withColumn("spans", F.array_sort(F.flatten(F.array_compact(F.array(*FORMATS, "found")))))
    return rows.withColumn("document", F.col("document").withField("text", F.when(
        F.size("spans") > 0, _without(F.col("text"), F.col("spans"))).otherwise(F.col("text")))).select("document.*")
