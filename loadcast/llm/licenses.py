"""Detect licence texts and notices by template similarity, using only built-in Spark functions.

Passages and templates are converted to sets of normalised word bigrams and compared using the
Dice coefficient 2 |A ∩ B| / (|A| + |B|). A coefficient of t requires t / (2 - t) ≤ |A| / |B| ≤
(2 - t) / t, so each passage is only compared with templates of a similar size. The candidate
passages of a document are its full text, paragraphs, lines, and spans of template bigrams. Spans
make detection independent of text layout. Document texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from loadcast.functions.expressions import pushdown_barrier, let, create_small_df
from loadcast.llm.license_templates import standard_templates
from loadcast.llm.text import text_or_empty, extract_words

# Templates are broadcast, so their total size is capped. All SPDX licence texts would fit.
MAX_TEMPLATE_CHARS = 2**23
MIN_THRESHOLD = 0.5

# Maximum consecutive non-template bigrams allowed in a span. A gap of zero separates a short notice
# from the surrounding prose, while a small gap tolerates a name inserted into a long licence.
SPAN_GAPS = (0, 8)

_SIZE_BAND_RATIO = 1.5
# Maximum bigram count of short texts such as notices, headers and one-page licences.
_SHORT_BIGRAMS = 400
# Matches a copyright line, stopping before any "all rights reserved" or licence notice.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:(?:copyright|\(c\)|©)[ \t]*+){1,3}\d{4}"
    r".*?(?=all rights reserved|(?:licen[cs]ed|released|distributed) under|$)"
)
# Spellings that differ between copies of the same licence.
_SPELLING_VARIANTS = {"licenc": "licens", "https:": "http:", " & ": " and "}
# A line with no words, such as a blank comment line, ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_WORD = r"[\p{L}\p{N}]+"


def normalize_text(text: Column) -> Column:
    """Lowercase the text and standardise spelling, preserving all words and line breaks."""
    text = lower(text)
    for variant, standard in _SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(standard))
    return text


def _text_variants(text: Column) -> Column:
    """Return the full text and, if it has copyright lines, a copy with them removed.

    Copyright holders vary between copies of a licence, but those lines may contain licence text.
    """
    return array_distinct(array(text, regexp_replace(text, _COPYRIGHT_LINE, "")))


def _split_segments(text: Column) -> Column:
    return concat(array(text), split(text, _PARAGRAPH_BREAK), split(text, "\n"))


def _bigrams(tokens: Column) -> Column:
    """Return the word bigrams in order, as 64-bit hashes."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return transform(next_tokens, lambda next_token, i: xxhash64(tokens[i], next_token))


def bigram_set(tokens: Column) -> Column:
    return array_distinct(let(tokens, _bigrams))


def _extract_spans(
    tokens: Column, positions: Column, max_gap: int, min_bigrams: Column
) -> Column:
    """Return the text of each span of bigram ``positions`` with no gap larger than ``max_gap``.

    Spans shorter than ``min_bigrams`` cannot match their template group and are dropped.
    """

    def find_boundaries(step: int) -> Column:
        def is_boundary(pos: Column, i: Column) -> Column:
            return coalesce(
                F.abs(get(positions, i + step) - pos) > max_gap + 1, lit(True)
            )

        return F.filter(positions, is_boundary)

    def build_span_text(first: Column, last: Column) -> Column:
        span_tokens = transform(sequence(first, last + 1), lambda i: tokens[i])
        return when(last - first + 1 >= min_bigrams, array_join(span_tokens, " "))

    return array_compact(
        zip_with(find_boundaries(-1), find_boundaries(1), build_span_text)
    )


def _places(bigrams: Column, targets: Column) -> Column:
    """Return the positions of ``targets``. Hash buckets keep lookups fast for long licences."""
    num_buckets = ceil(sqrt(F.size(targets)))
    buckets = transform(
        sequence(lit(0), num_buckets - 1),
        lambda i: F.filter(targets, lambda bigram: pmod(bigram, num_buckets) == i),
    )

    def find_positions(buckets: Column) -> Column:
        def position_if_match(bigram: Column, i: Column) -> Column:
            return when(
                array_contains(buckets[pmod(bigram, F.size(buckets))], bigram), i
            )

        return array_compact(transform(bigrams, position_if_match))

    return let(buckets, find_positions)


def _build_template_groups(templates_df: DataFrame, threshold: float) -> DataFrame:
    """Return each template group's bigrams (``known``) and minimum overlap to match (``needed``).

    Short templates share one group, and each long licence has its own. A long licence contains so
    many common phrases that its bigrams would merge a notice with adjacent prose or licence text.
    """
    size = F.size("bigrams")
    min_overlap = greatest(floor(F.min(size) * threshold / (2 - threshold)), lit(1))
    vocab = array_distinct(flatten(collect_list("bigrams")))
    group_key = when(size > _SHORT_BIGRAMS, col("license")).alias("owner")
    return (
        templates_df.filter(size > 0)
        .groupBy(group_key)
        .agg(vocab.alias("known"), min_overlap.alias("needed"))
    )


def _match_template_groups(bigrams: Column, groups: Column) -> Column:
    """Return the template groups matching ``bigrams``, as structs of ``needed`` and ``shared``.

    A long licence is superseded by a similar one, such as its next version, if the text contains
    most of the bigrams unique to the other licence and lacks most of those unique to this one.
    """

    def add_shared_bigrams(group: Column) -> Column:
        return group.withField("shared", array_intersect(group["known"], bigrams))

    def unique_coverage(group: Column, other: Column) -> Column:
        sizes = (
            F.size(array_except(group[key], other[key])) for key in ("shared", "known")
        )
        return try_divide(*sizes)

    def is_superseded(group: Column, other: Column) -> Column:
        is_weaker = (unique_coverage(group, other) < 0.5) & (
            unique_coverage(other, group) > 0.5
        )
        return when(group["owner"] != other["owner"], is_weaker).eqNullSafe(True)

    def drop_superseded(matches: Column) -> Column:
        best_matches = F.filter(
            matches, lambda x: ~exists(matches, lambda y: is_superseded(x, y))
        )
        return transform(best_matches, lambda group: group.dropFields("owner", "known"))

    candidates = F.filter(groups, lambda group: F.size(bigrams) >= group["needed"])
    overlaps = transform(candidates, add_shared_bigrams)
    return let(
        F.filter(overlaps, lambda x: F.size(x["shared"]) >= x["needed"]),
        drop_superseded,
    )


def _extract_candidate_passages(texts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return each text's ``id`` with each distinct ``passage``, as space-separated words.

    Texts with too little bigram overlap to match any template group are dropped before splitting.
    """
    text = col("text")
    tokens = col("tokens")
    bigrams = col("bigrams")
    vocab = groups_df.agg(array_distinct(flatten(collect_list("known")))).scalar()
    all_groups = groups_df.agg(
        collect_list(struct("owner", "known", "needed"))
    ).scalar()

    def extract_group_spans(group: Column) -> Column:
        def extract_for_all_gaps(positions: Column) -> Column:
            min_bigrams = group["needed"]
            return concat(
                *(
                    _extract_spans(tokens, positions, gap, min_bigrams)
                    for gap in SPAN_GAPS
                )
            )

        return let(_places(bigrams, group["shared"]), extract_for_all_gaps)

    # Prefilter long texts against the combined vocabulary to avoid a full pass per template group.
    prefiltered = when(
        F.size(bigrams) > _SHORT_BIGRAMS, array_intersect("known", bigrams)
    )
    segments = flatten(transform(_text_variants(text), _split_segments))
    layout_passages = transform(
        array_distinct(segments), lambda x: array_join(extract_words(x, _WORD), " ")
    )
    span_passages = flatten(transform("used", extract_group_spans))
    matched_groups = let(
        prefiltered.otherwise(bigrams),
        lambda x: _match_template_groups(x, col("wordings")),
    )
    return (
        texts_df.select("id", pushdown_barrier(normalize_text(text).alias("text")))
        .select("*", pushdown_barrier(extract_words(text, _WORD).alias("tokens")))
        .select("*", pushdown_barrier(_bigrams(tokens).alias("bigrams")))
        .withColumns({"known": vocab, "wordings": all_groups})
        .select("id", text, tokens, bigrams, matched_groups.alias("used"))
        .select("id", text, tokens, bigrams, pushdown_barrier("used"))
        .filter(F.size("used") > 0)
        .select("id", explode(array_distinct(concat(layout_passages, span_passages))))
        .toDF("id", "passage")
    )


def _size_band(size: Column) -> Column:
    return floor(log(_SIZE_BAND_RATIO, size + 1))


def _build_template_bigram_sets(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = [{"license": license_id, "text": text} for license_id, text in templates]
    bigrams = bigram_set(extract_words(col("text"), _WORD))
    return (
        create_small_df(spark, rows, "license STRING, text STRING")
        .select(
            "license",
            explode(_text_variants(normalize_text(text_or_empty("text")))).alias(
                "text"
            ),
        )
        .select(pushdown_barrier("license", bigrams.alias("bigrams")))
    )


def _group_templates_by_size(templates_df: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate ``templates`` and their combined bigrams for each passage size band."""
    size = F.size("bigrams")
    max_ratio = (2 - threshold) / threshold
    bands = sequence(
        _size_band(floor(size / max_ratio)), _size_band(ceil(size * max_ratio))
    )
    return (
        templates_df.filter(size > 0)
        .select(explode(bands).alias("band"), "license", "bigrams")
        .groupBy("band")
        .agg(collect_list(struct("license", "bigrams")).alias("templates"))
        .withColumn("known", array_distinct(flatten("templates.bigrams")))
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's distinct matching passages: id, ``license``, ``dice``, ``passage``.

    ``templates`` are (licence name, text) pairs. Each passage is assigned the most similar template
    if its score is at least ``threshold``, with ties broken by name in ascending order. Passages
    are returned as normalised words. A passage with fewer than two words never matches.
    """
    templates = standard_templates() if templates is None else templates
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates hold more than {MAX_TEMPLATE_CHARS:,} characters."
        )
    if not MIN_THRESHOLD <= threshold <= 1:
        raise ValueError(f"The threshold must lie between {MIN_THRESHOLD} and 1.")

    bigrams = col("bigrams")
    size = F.size("bigrams")

    def dice(overlap: Column, other_size: Column) -> Column:
        return try_divide(2 * overlap, size + other_size)

    def is_size_compatible(template: Column) -> Column:
        other_size = F.size(template["bigrams"])
        return dice(least(size, other_size), other_size) >= threshold

    def score_template(template: Column) -> Column:
        overlap = F.size(array_intersect(bigrams, template["bigrams"]))
        distance = -dice(overlap, F.size(template["bigrams"]))
        return struct(distance.alias("distance"), template["license"].alias("license"))

    templates_df = _build_template_bigram_sets(docs.sparkSession, templates)
    texts_df = docs.select(id_col, text_or_empty(text_col)).toDF("id", "text")
    passages_df = _extract_candidate_passages(
        texts_df, _build_template_groups(templates_df, threshold)
    ).select("*", pushdown_barrier(bigram_set(split("passage", " ")).alias("bigrams")))
    bands_df = broadcast(_group_templates_by_size(templates_df, threshold))
    # Upper bound: the score of a template containing exactly the bigrams shared with the band.
    max_dice = let(F.size(array_intersect("known", bigrams)), lambda n: dice(n, n))
    best_match = array_min(
        transform(F.filter("templates", is_size_compatible), score_template)
    )
    return (
        passages_df.join(
            bands_df, (_size_band(size) == col("band")) & (max_dice >= threshold)
        )
        .select("id", "passage", inline(array(best_match)))
        .select("id", "license", (-col("distance")).alias("dice"), "passage")
        .filter(col("dice") >= threshold)
        .withColumnRenamed("id", id_col)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per id with the best ``license``, its ``dice`` score and all ``licenses``.

    See ``find_licenses``. Unmatched documents, including null or empty texts, get nulls and an
    empty list. Texts are scanned in full. Ties are broken by name in ascending order. Rows with the
    same id, including null, are aggregated as one document. Other columns are ignored.
    """
    matches_df = find_licenses(docs, templates, threshold, id_col, text_col)
    best_license = F.min(struct(-col("dice"), "license"))["license"]
    summary_df = matches_df.groupBy(col(id_col).alias("found_in")).agg(
        best_license.alias("license"),
        F.max("dice").alias("dice"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    ids_df = docs.select(col(id_col).alias("id")).distinct()
    return ids_df.join(
        summary_df, col("id").eqNullSafe(col("found_in")), "left"
    ).select(
        col("id").alias(id_col),
        "license",
        "dice",
        coalesce("licenses", array().cast("array<string>")).alias("licenses"),
    )
