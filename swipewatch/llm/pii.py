"""PII detection by bootstrapping from known formats to context patterns, using only DataFrame operations.

Every identifier-like token is an instance, and the words around it are its patterns. Instances that
match a known format are the seeds. A pattern's confidence is the mean score of the distinct instances
it occurs with, and an instance's score is the highest confidence among its trusted patterns. Iterating
the two steps lets new instances provide evidence for new patterns (Brin, 1998; Agichtein and Gravano, 2000).

The graph stores hashes, never raw values. To handle skew, frequent patterns and instances are
pre-aggregated before each shuffle and salted in each join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    md5,
    regexp_extract_all,
    right,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from swipewatch.functions.arrays import bind
from swipewatch.llm.columns import with_doc_key, sanitised_text
from swipewatch.llm.pii_spans import (
    kind_name,
    find_known_spans,
    find_matches,
    mask_spans,
    may_contain_pii,
    span,
)
from swipewatch.operators.hot_keys import KeySplit, salted_join
from swipewatch.sources.folders import materialize

# Matches a token containing a digit or an at sign, including inner punctuation and spaces between digits.
_TOKEN = (
    r"(?<![\p{L}._%+-])[\p{L}._%+-]*+[0-9@]"
    r"(?:[\p{L}0-9]|[._%+@/-](?=[\p{L}0-9])|(?<=[0-9])[ ()-]{1,2}(?=[0-9]))*+"
)
_IDENTIFIER_LIKE = r"^(?=.{6})(?:[^@]*+@|(?:[^0-9]*+[0-9]){4})"
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping context patterns.

    Attributes:
        iterations: Number of rounds of pattern and instance scoring. This is also the maximum number of
            pattern hops between a seed and an identifier discovered from it.
        min_confidence: Minimum confidence for a pattern to be trusted.
        doubt: Smoothing pseudocount of zero-score instances per pattern, so a few seeds cannot make it trusted.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 3.0


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` (`kind`, `start`, `end`) found in its full text.

    Spans of known formats are always included. Every mention of a discovered instance, in any context,
    adds an `identifier` span, as does a seed with more digits than its known formats account for.
    Only tokens of at least six characters with an at sign or four digits can be discovered, which
    excludes ordinary words. Spans are sorted by start, then by the order of `PII_KINDS`.

    Every row gets a result regardless of its id; null or empty text has no spans. Duplicate rows and
    mentions add no evidence. Other columns are ignored, and empty input returns no rows.

    Args:
        docs: Input documents.
        seeds: Additional identifiers known to be PII, in a `value` column. Matching is case-insensitive.
        bootstrap: Settings for bootstrapping context patterns.
    """

    def with_kind_name(pii_span: Column) -> Column:
        return struct(
            kind_name(pii_span["kind"]).alias("kind"),
            pii_span["start"].alias("start"),
            pii_span["end"].alias("end"),
        )

    return _find_spans(with_doc_key(docs), seeds, bootstrap).select(
        "key.doc_id", transform("spans", with_kind_name).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace the `find_pii` spans in `text` with tags like `<EMAIL>`, keeping all rows and columns of `docs`.

    If `length_column` is given, it is updated with the new length of each redacted text. Rows without spans,
    such as those with null text, are returned unchanged. Rows that cannot contain PII also skip the shuffle.
    """
    keyed_docs = with_doc_key(docs)
    doc_spans = (
        _find_spans(keyed_docs, seeds, bootstrap).where(size("spans") > 0).distinct()
    )

    def with_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if length_column is None:
            return row
        return row.withField(
            length_column, length(text).cast(docs.schema[length_column].dataType)
        )

    redacted_row = bind(mask_spans(sanitised_text("row.text"), col("spans")), with_text)
    is_candidate = may_contain_pii(col("text"))
    candidates = (
        keyed_docs.where(is_candidate).drop("text").join(doc_spans, "key", "left")
    )
    redacted_docs = candidates.select(
        when(col("spans").isNotNull(), redacted_row).otherwise(col("row")).alias("row")
    )
    return (
        keyed_docs.where(~is_candidate)
        .select("row.*")
        .union(redacted_docs.select("row.*"))
    )


def _find_spans(
    keyed_docs: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    candidates = keyed_docs.select(
        "key",
        when(may_contain_pii(col("text")), col("text")).otherwise("").alias("text"),
    )
    match_columns = {
        "known": find_known_spans(col("text")),
        "mentions": _extract_mentions(col("text")),
    }
    scanned_docs = materialize(
        candidates.withColumns(match_columns).drop("text"), "examined"
    )
    mentions = scanned_docs.select("key", "key.doc_id", inline("mentions"))

    seed_instances = mentions.where("is_seed").select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(
            seeds.select(_hash_instance(col("value")))
        )
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "instance").distinct(),
        "edges",
    )
    pii_instances = _score_instances(
        edges, seed_instances.distinct(), bootstrap
    ).select("instance")

    discovered = salted_join(
        mentions.where("not is_covered"),
        pii_instances,
        ["instance"],
        ["doc_id", "start"],
    )
    added_spans = collect_set(span(col("start"), "identifier", col("end"))).alias(
        "added"
    )
    spans = coalesce(sort_array(concat("known", "added")), "known").alias("spans")
    return scanned_docs.join(
        discovered.groupBy("key").agg(added_spans), "key", "left"
    ).select("key", spans)


def _score_instances(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Compute the `score` of each `instance` that is a seed or occurs with a trusted pattern."""
    # Decimal sums are order-independent, so results are deterministic for patterns right at the threshold.
    score_type = "decimal(7, 6)"
    scores = seed_scores = materialize(
        seeds.select("instance", lit(1).cast(score_type).alias("score")), "seeds"
    )
    by_instance = KeySplit.plan(edges, ["instance"], ["pattern"])
    by_pattern = KeySplit.plan(edges, ["pattern"], ["instance"])
    confidence = (F.sum("score") / (count("*") + bootstrap.doubt)).cast(score_type)
    for _ in range(bootstrap.iterations):
        pattern_scores = (
            by_instance.join(edges, scores, "left")
            .groupBy("pattern")
            .agg(confidence.alias("score"))
        )
        trusted_patterns = pattern_scores.where(
            col("score") >= bootstrap.min_confidence
        )
        propagated_scores = by_pattern.join(edges, trusted_patterns).select(
            "instance", "score"
        )
        scores = materialize(
            propagated_scores.union(seed_scores)
            .groupBy("instance")
            .agg(F.max("score").alias("score")),
            "scores",
        )
    return scores


def _hash_instance(value: Column) -> Column:
    return unhex(md5(lower(value)))


def _extract_mentions(text: Column) -> Column:
    """Extract the identifier-like tokens of a text with their `start`, `end`, `instance` and `patterns`.

    `is_seed` marks tokens containing a known format. `is_covered` means nothing identifier-like remains after masking.
    """

    def build_mention(token: Column, known_spans: Column) -> Column:
        return struct(
            token["start"].alias("start"),
            token["end"].alias("end"),
            _hash_instance(token["value"]).alias("instance"),
            (size(known_spans) > 0).alias("is_seed"),
            (~mask_spans(token["value"], known_spans).rlike(_IDENTIFIER_LIKE)).alias(
                "is_covered"
            ),
            _hash_contexts(token["before"], token["after"]).alias("patterns"),
        )

    tokens = F.filter(
        find_matches(text, _TOKEN), lambda token: token["value"].rlike(_IDENTIFIER_LIKE)
    )
    return transform(
        tokens,
        lambda token: bind(
            find_known_spans(token["value"]), lambda spans: build_mention(token, spans)
        ),
    )


def _hash_contexts(before: Column, after: Column) -> Column:
    """Hash a mention's same-line contexts: the previous word, the previous two words, and the word on each side."""

    def extract_words(gap: Column) -> Column:
        return regexp_extract_all(lower(gap), lit(r"\p{L}+"), 0)

    def build_contexts(left_words: Column) -> Column:
        next_word = get(
            extract_words(substring_index(left(after, lit(_CONTEXT_CHARS)), "\n", 1)), 0
        )
        last = try_element_at(left_words, lit(-1))
        second_last = try_element_at(left_words, lit(-2))
        return array(
            last,
            concat(second_last, lit(" "), last),
            concat(last, lit(" _ "), next_word),
        )

    contexts = bind(
        extract_words(substring_index(right(before, lit(_CONTEXT_CHARS)), "\n", -1)),
        build_contexts,
    )
    return transform(
        F.filter(contexts, lambda context: context.isNotNull()),
        lambda context: xxhash64(context),
    )
