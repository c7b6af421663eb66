"""Detect licence texts and notices using the Dice coefficient of word bigrams.

Templates are compared with the full text and with each paragraph, line and sentence. They are also
compared with each long span that is dense in template bigrams, which finds a licence regardless of
line wrapping or surrounding text. One stray bigram would break the match for a span as short as a
notice, so all short spans are tried and the best match is kept where they overlap.

Sets of sizes a and b can only reach a coefficient t if a / b lies between t / (2 - t) and its
inverse. Each template is therefore indexed by its few compatible size buckets, and candidates are
found by joining on the bucket. The same bound limits how many template bigrams a match can miss,
so a prefix filter discards most texts before they are split into passages. Only built-in functions
are used, and no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.frames import broadcast_if_small, texts
from kerbside.llm.licence_templates import TEMPLATES

MIN_DICE = 0.8

# A long span ends when no template bigram follows within STRETCH_GAP_WORDS words. Below
# MIN_STRETCH_WORDS, every span is tried instead, down to each template's lower size bound.
STRETCH_GAP_WORDS, MIN_STRETCH_WORDS = 12, 20

# Matches from "copyright" or its symbol, followed by a year, to the end of the sentence or line.
_COPYRIGHT_STATEMENT = r"(?:copyright|©)[ ©]{0,3}(?:\(c\) )?\d{4}[^.\n]{0,100}"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_PARAGRAPH_END, _LINE_END, _SENTENCE_END = r"\n[ \t\r#*/;-]*\n", r"\n", r"[.!?] |\n"
_WORD = r"[\p{L}\p{N}]+"
_CLAUSE_END = r"\n|\S\s|\s\S"

_PLACES = "sequence(1, size(words) - 1)"
_BIGRAM = "xxhash64(words[place - 1], words[place])"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``doc_id``, ``licence``, ``dice``, ``licences`` and ``inline`` for each input row.

    ``templates`` holds (licence name, text) pairs. A passage matches its most similar template if
    the coefficient is at least ``min_dice``. ``licences`` lists every licence in the document;
    ``licence`` and ``dice`` describe its best match, or are null. Ties go to the name that sorts
    first. Null, empty and one-word texts have no licence. Rows with the same id, including a null
    id, are evaluated together.

    ``inline`` lists licences whose notice appears only within a longer sentence and so may be just
    a mention. An inline notice also counts towards the other columns if it ends its clause, as in
    "This project is licensed under the MIT License.", but ranks below all standalone matches.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    template_df = docs.sparkSession.range(1).select(
        F.explode(
            F.lit([list(pair) for pair in templates]).cast("array<array<string>>")
        )
    )
    template_df = _normalize_text(
        template_df.selectExpr("col[0] AS licence", "col[1] AS text")
    )
    template_df = _with_bigrams(_with_words(template_df))
    min_size, max_size = _size_bounds(min_dice)
    template_index = template_df.select(
        "licence",
        F.col("bigrams").alias("template"),
        min_size.alias("smallest"),
        max_size.alias("largest"),
        F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size))).alias(
            "size_class"
        ),
    )
    template_index = broadcast_if_small(template_index, 64 + 8 * F.size("template"))

    in_prefix = _build_bigram_predicate(
        _select_prefix_filter_bigrams(template_df, min_dice)
    )
    in_template = _build_bigram_predicate(template_df.select(F.explode("bigrams")))
    in_short_template = _build_bigram_predicate(
        template_df.filter(min_size < MIN_STRETCH_WORDS - 1).select(
            F.explode("bigrams")
        )
    )
    candidates = _with_words(_normalize_text(texts(docs))).filter(
        f"exists({_PLACES}, {in_prefix})"
    )
    candidates = _add_column_with_barrier(
        candidates, "marks", F.expr(f"filter({_PLACES}, {in_template})")
    )
    candidates = _add_column_with_barrier(
        candidates, "brief_marks", F.expr(f"filter(marks, {in_short_template})")
    )
    overlap = F.size(F.array_intersect("bigrams", "template"))
    matches = (
        _with_bigrams(_with_words(_extract_passages(candidates)))
        .withColumn("size", F.size("bigrams"))
        .withColumn("size_class", _size_bucket(F.col("size")))
        .join(template_index, "size_class")
        .filter("size BETWEEN smallest AND largest")
        .withColumn("dice", 2 * overlap / (F.col("size") + F.size("template")))
        .filter(F.col("dice") >= min_dice)
    )
    licences_by_doc = (
        _select_best_matches(matches)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.expr(
                "min(struct(is_inline, rank, licence)) FILTER (WHERE ends_clause) AS best"
            ),
            F.expr("collect_set(licence) FILTER (WHERE ends_clause) AS licences"),
            F.expr("collect_set(licence) FILTER (WHERE is_inline) AS inline"),
            F.expr("collect_set(licence) FILTER (WHERE NOT is_inline) AS alone"),
        )
    )
    return (
        docs.select("doc_id")
        .join(licences_by_doc, F.expr("doc_id <=> found_in"), "left")
        .selectExpr(
            "doc_id",
            "best.licence AS licence",
            "-best.rank AS dice",
            "coalesce(sort_array(licences), array()) AS licences",
            "coalesce(sort_array(array_except(inline, alone)), array()) AS inline",
        )
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best template per passage, dropping short spans that overlap a better one."""
    ranked = matches.selectExpr(
        "doc_id",
        "coalesce(run.scope, xxhash64(bigrams)) AS scope",
        "coalesce(run.first, 0) AS first",
        "coalesce(run.last, 0) AS last",
        "coalesce(run.is_inline, false) AS is_inline",
        "coalesce(run.ends_clause, true) AS ends_clause",
        "-dice AS rank",
        "licence",
    ).distinct()
    window = Window.partitionBy("doc_id", "scope").orderBy("first")
    window = window.rangeBetween(-MIN_STRETCH_WORDS, MIN_STRETCH_WORDS)
    is_better_overlap = (
        "rival.first <= last AND first <= rival.last AND rival.match < match"
    )
    return (
        ranked.withColumn("match", F.struct("rank", "licence"))
        .withColumn(
            "rivals", F.collect_list(F.struct("first", "last", "match")).over(window)
        )
        .filter(f"NOT exists(rivals, rival -> {is_better_overlap})")
    )


def _normalize_text(df: DataFrame) -> DataFrame:
    """Lowercase, standardize on "license" and strip copyright statements, which always differ."""
    df = _add_column_with_barrier(
        df, "text", F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    )
    has_copyright = F.col("text").contains("copyright") | F.col("text").contains("©")
    stripped = F.when(has_copyright, F.regexp_replace("text", _COPYRIGHT_STATEMENT, ""))
    return _add_column_with_barrier(df, "text", stripped.otherwise(F.col("text")))


def _extract_passages(docs: DataFrame) -> DataFrame:
    parts = (
        F.split("text", pattern)
        for pattern in (_PARAGRAPH_END, _LINE_END, _SENTENCE_END)
    )
    passages = F.transform(
        F.array_distinct(F.concat(F.array("text"), *parts, _find_long_spans())),
        lambda text: F.struct(text.alias("text"), F.lit(None).alias("run")),
    )
    docs = _add_column_with_barrier(
        docs, "gaps", F.split(F.concat(F.lit("\n"), "text", F.lit("\n")), _WORD)
    )
    docs = _add_column_with_barrier(docs, "scope", F.xxhash64("text"))
    return docs.select(
        "doc_id", F.inline_outer(F.concat(passages, _find_short_spans()))
    )


def _find_short_spans() -> Column:
    """Return spans under ``MIN_STRETCH_WORDS`` whose first and last bigrams are in ``brief_marks``.

    Positions in ``words`` are 1-based, and ``gaps[n]`` is the separator after the n-th word.
    """
    positions = F.col("brief_marks")
    gaps = F.col("gaps")
    max_len = MIN_STRETCH_WORDS - 1

    def build_passage(first: Column, last: Column) -> Column:
        is_standalone = gaps[first - 1].rlike(_SENTENCE_END) & gaps[last].rlike(
            _SENTENCE_END
        )
        span = F.struct(
            "scope",
            first.alias("first"),
            last.alias("last"),
            (~is_standalone).alias("is_inline"),
            gaps[last].rlike(_CLAUSE_END).alias("ends_clause"),
        )
        text = F.array_join(F.slice("words", first, last - first + 1), " ")
        return F.struct(text.alias("text"), span.alias("run"))

    def build_spans_from(first: Column, index: Column) -> Column:
        ends = F.filter(
            F.slice(positions, index + 1, max_len),
            lambda end: end + 1 - first < max_len,
        )
        return F.transform(ends, lambda end: build_passage(first, end + 1))

    return F.flatten(F.transform(positions, build_spans_from))


def _find_long_spans() -> Column:
    """Return long spans of ``words``, split at large gaps between bigram positions in ``marks``."""
    starts, ends = (
        f"filter(marks, (mark, n) -> nvl(abs(get(marks, {neighbour}) - mark) > {STRETCH_GAP_WORDS}, true))"
        for neighbour in ("n - 1", "n + 1")
    )
    spans = F.expr(f"zip_with({starts}, {ends}, (a, z) -> slice(words, a, z - a + 2))")
    long_spans = F.filter(spans, lambda span: F.size(span) >= MIN_STRETCH_WORDS)
    return F.transform(long_spans, lambda span: F.array_join(span, " "))


def _build_bigram_predicate(template_bigrams: DataFrame) -> str:
    """Build a SQL lambda that tests whether the bigram at a position is in ``template_bigrams``."""
    literals = ", ".join(
        f"{bigram}L" for (bigram,) in sorted(set(template_bigrams.collect()))
    )
    return f"place -> {_BIGRAM} IN ({literals or 'NULL'})"


def _with_words(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into ``words`` and drop rows with fewer than two words."""
    words = F.array_remove(F.split("text", _NON_WORD_PATTERN), "")
    return _add_column_with_barrier(df, "words", words).filter("size(words) > 1")


def _with_bigrams(df: DataFrame) -> DataFrame:
    bigrams = F.expr(f"array_distinct(transform({_PLACES}, place -> {_BIGRAM}))")
    return _add_column_with_barrier(df, "bigrams", bigrams)


def _size_bucket(size: Column) -> Column:
    return F.floor(4 * F.log2(size))


def _size_bounds(min_dice: float) -> tuple[Column, Column]:
    """Return the minimum and maximum set sizes that can reach ``min_dice`` against ``bigrams``."""
    ratio = min_dice / (2 - min_dice)
    size = F.size("bigrams")
    return F.ceil(size * ratio - 1e-9).cast("int"), F.floor(size / ratio + 1e-9).cast(
        "int"
    )


def _select_prefix_filter_bigrams(templates: DataFrame, min_dice: float) -> DataFrame:
    """Select one more bigram per template than a match can miss, longest (likely rarest) first."""
    by_length = f"struct(length(words[place - 1] || words[place]), {_BIGRAM} AS bigram)"
    bigrams = F.sort_array(
        F.expr(f"transform({_PLACES}, place -> {by_length})"), asc=False
    )
    longest_first = F.array_distinct(bigrams["bigram"])
    max_missing = F.size("bigrams") - _size_bounds(min_dice)[0]
    return templates.select(F.explode(F.slice(longest_first, 1, max_missing + 1)))


def _add_column_with_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so predicate pushdown doesn't recompute it."""
    return df.withColumn(name, F.explode_outer(F.array(value)))
