"""Detect and redact personal data (PII) by bootstrapping from seeds, using only DataFrame functions.

Seeds are emails, IP addresses, card numbers and phone numbers that pass strict format validation,
plus any known identifiers supplied by the caller. The surrounding words become context patterns, such
as "card number: _". Patterns and identifiers are then scored iteratively: a pattern by the identifiers
it matches, and an identifier by its highest-confidence pattern. An identifier that fails seed
validation is therefore still detected if it appears in a context typical of personal data.

Patterns only match candidates of at least six characters: ASCII alphanumeric tokens that contain a
digit, or digit groups joined by spaces or brackets. Context alone cannot distinguish anything else
from ordinary words and numbers, so names and short codes are detected only if the caller supplies them.
Known values are matched regardless of format.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundtime.llm.rows import DOCUMENT_KEY, document_key
from groundtime.operators.skew import Lookup
from groundtime.sources.files import OwnFolder
from groundtime.sources.scratch import rolling_folders, stage

# Seed formats. The possessive quantifiers and lookbehinds do not change the matches, but prevent
# stack overflows and quadratic runtime on long runs of digits or letters.
SEED_REGEXES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SEED_KINDS = tuple(SEED_REGEXES)

# A candidate identifier is an ASCII alphanumeric token with at least one digit and optional single separators.
DISCOVERED_KIND = "identifier"
_TOKEN_REGEX = r"(?<![\p{L}0-9])(?<![A-Za-z0-9][._/@-])(?:[A-Za-z]++[._/@-]?+)*+[0-9](?:[._/@-]?[A-Za-z0-9])*+"
# It can also be several digit groups, such as "(555) 010 0199". A prefix of a longer token is not a group.
_DIGIT_GROUP_REGEX = (
    r"(?:\([0-9]++\)|\[[0-9]++\]|[0-9]++(?:-[0-9]++)*+(?![._/@-]?[A-Za-z0-9]))"
)
_GROUPED_NUMBER_REGEX = rf"(?=[0-9(\[])(?:(?![0-9])|(?<![\p{{L}}0-9])(?<![A-Za-z0-9][._/@-])){_DIGIT_GROUP_REGEX}(?:(?:-|\h*+){_DIGIT_GROUP_REGEX})++"
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 48

# Word characters exclude scripts written without spaces or with attached particles, where a word may end anywhere.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD_CHAR_REGEX = rf"[\p{{L}}\p{{M}}\p{{Nd}}&&[^{_UNSPACED_SCRIPTS}]]"
_WORD_BOUNDARY_REGEX = rf"(?:(?<!{_WORD_CHAR_REGEX})|(?!{_WORD_CHAR_REGEX}))"


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters that control which context patterns are trusted."""

    # A pattern is trusted if sum(identifier scores) / (identifier count + `doubt`) meets this threshold.
    min_confidence: float = 0.8
    # Smoothing term: a pseudocount of non-PII matches, so that patterns with little support are not trusted.
    doubt: float = 1.0
    # Each iteration propagates confidence one pattern further from the seeds.
    iterations: int = 3


def find_spans(
    docs_df: DataFrame,
    known: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the PII spans in full texts: `doc_id`, `text_hash`, `kind`, `start`, `end`, `start_byte` and `end_byte`.

    `start` and `end` are zero-based code point offsets, and `end` is exclusive. Seeds are the leftmost
    matches of each kind and may overlap seeds of another kind. An `identifier` is either an exact match of
    a `value` in `known` on word boundaries, or a candidate matched by a trusted pattern. It is never
    contained in another span. Blank known values are ignored, null and empty texts have no spans, rows
    with the same id and text are deduplicated, and other columns are ignored.
    """
    mentions_df = stage(_extract_mentions(docs_df, known))
    trusted_patterns = _learn_trusted_patterns(mentions_df, bootstrap)
    columns = [*DOCUMENT_KEY, "kind", "start", "end", "start_byte", "end_byte"]
    candidates_df = mentions_df.filter("not seed").select(
        *columns, F.explode("patterns").alias("pattern")
    )
    discovered_df = (
        trusted_patterns.join(candidates_df, ["pattern"], "left_semi")
        .select(columns)
        .distinct()
    )
    return mentions_df.filter("seed").select(columns).unionByName(discovered_df)


def learn_patterns(
    docs_df: DataFrame,
    known: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each `pattern` that `find_spans` trusts and its `confidence`, for review. `_` marks the identifier."""
    return _learn_trusted_patterns(_extract_mentions(docs_df, known), bootstrap).table


def spans_per_document(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return each document as a `row` struct with a `spans` array sorted by start, empty if it has no spans.

    A span's `covered` field is the running maximum of `end_byte`, up to and including that span.
    """
    running_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end", "kind")
    span_struct = F.struct("start", "end", "kind", "start_byte", "end_byte", "covered")
    doc_spans_df = (
        spans_df.withColumn("covered", F.max("end_byte").over(running_window))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(span_struct)).alias("spans"))
    )
    joined_df = Lookup(doc_spans_df).join(
        docs_df.select(*document_key(), F.struct("*").alias("row")),
        DOCUMENT_KEY,
        "left",
    )
    return joined_df.select("row", F.coalesce("spans", F.array()).alias("spans"))


def redact(
    docs_df: DataFrame, spans_df: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Replace each span in `text` with a tag such as `<EMAIL>`. Overlapping spans merge under the first one's tag.

    All rows and columns are preserved. Rows without spans are unchanged, including those with null text.
    In redacted rows, `length_column`, if given, is set to the character count of the new text.
    """
    previous_end = "if(i = 0, 0, spans[i - 1].covered)"
    # Slice by byte offset for constant-time access; character offsets would rescan the text from the start each time.
    redacted_expr = f"""transform(array(binary(row.text)), bytes -> concat(
        array_join(transform(spans, (span, i) -> if(
            span.start_byte < {previous_end},
            '',
            string(substring(bytes, {previous_end} + 1, span.start_byte - {previous_end})) || '<' || upper(span.kind) || '>')), ''),
        string(substring(bytes, element_at(spans, -1).covered + 1))))[0]"""
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if length_column:
        redacted_row = redacted_row.withField(
            length_column,
            F.length("redacted").cast(docs_df.schema[length_column].dataType),
        )
    return (
        spans_per_document(docs_df, spans_df)
        .withColumn(
            "redacted", F.expr(f"if(array_size(spans) > 0, {redacted_expr}, null)")
        )
        .select(
            F.when(F.isnull("redacted"), F.col("row"))
            .otherwise(redacted_row)
            .alias("row")
        )
        .select("row.*")
    )


def _extract_mentions(docs_df: DataFrame, known: DataFrame | None) -> DataFrame:
    """Extract all seeds and candidate identifiers with their offsets and context `patterns`."""
    splits_df = _split_by_regexes(docs_df)
    if known is not None:
        splits_df = splits_df.unionByName(_split_by_known_values(docs_df, known))
    matches_df = _compute_match_offsets(splits_df).filter(
        F.col("listed") | _is_valid_match(F.col("kind"), F.col("value"))
    )

    is_seed_kind = F.col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    overlaps_previous = F.max(F.when(is_seed_kind, F.col("end"))).over(
        doc_window.orderBy("start")
    ) > F.col("start")
    overlaps_next = F.min(F.when(is_seed_kind, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    ) < F.col("end")
    mentions_df = matches_df.withColumns(
        {
            "seed": is_seed_kind | F.col("listed"),
            "overlaps": overlaps_previous | overlaps_next,
        }
    )
    mentions_df = mentions_df.filter("seed or overlaps is not true")

    # Drop candidates contained in any mention. Drop known values only if contained in a seed, which is always reported.
    preceding_window = doc_window.orderBy(
        "start", F.desc("end"), is_seed_kind.desc(), F.desc("seed")
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    max_seed_end = F.max(F.when(F.col("seed"), F.col("end"))).over(preceding_window)
    max_end = F.when(F.col("listed"), max_seed_end).when(
        ~is_seed_kind, F.max("end").over(preceding_window)
    )
    mentions_df = mentions_df.withColumn("contained", max_end >= F.col("end")).filter(
        "contained is not true"
    )

    # Keep only a hash of each value, so that no raw identifiers are written to the scratch tables.
    return mentions_df.select(
        *DOCUMENT_KEY,
        *["kind", "start", "end", "start_byte", "end_byte", "seed"],
        F.xxhash64("value").alias("instance"),
        _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
    )


def _split_on_regex(
    kind: str, split_id: Column, regex: Column, listed: bool = False
) -> Column:
    """Split `text` into regex matches (`value`) and the text around them (`gap`).

    `split_id` is stored as `finder` and distinguishes different splits of the same text.
    """
    return F.struct(
        F.lit(kind).alias("kind"),
        split_id.alias("finder"),
        F.lit(listed).alias("listed"),
        F.regexp_extract_all("text", regex, 0).alias("value"),
        F.split("text", regex).alias("gap"),
    )


def _split_by_regexes(docs_df: DataFrame) -> DataFrame:
    text = F.col("text")
    has_digit = F.col("has_digit")
    prefilters = {"email": text.contains("@"), "phone": has_digit & text.contains("+")}
    regexes = [
        *SEED_REGEXES.items(),
        (DISCOVERED_KIND, _TOKEN_REGEX),
        (DISCOVERED_KIND, _GROUPED_NUMBER_REGEX),
    ]
    split_exprs = [
        F.when(
            prefilters.get(kind, has_digit),
            _split_on_regex(kind, F.lit(str(index)), F.lit(regex)),
        )
        for index, (kind, regex) in enumerate(regexes)
    ]
    texts_df = docs_df.select(
        *document_key(), "text", text.rlike("[0-9]").alias("has_digit")
    )
    return texts_df.select(*DOCUMENT_KEY, F.inline(F.array(*split_exprs)))


def _split_by_known_values(docs_df: DataFrame, known: DataFrame) -> DataFrame:
    """Split texts on known values. Each text is searched only for values that match one of its token n-grams."""

    def tokenize(column: str) -> Column:
        return F.regexp_extract_all(
            column, F.lit(rf"{_WORD_CHAR_REGEX}++|\S"), 0
        ).alias("pieces")

    values_df = (
        known.select(F.col("value").cast("string"))
        .distinct()
        .select("value", tokenize("value"))
    )
    known_lookup = Lookup(
        values_df.selectExpr(
            "value", "xxhash64(pieces) as run", "size(pieces) as width"
        ).filter("width > 0")
    )
    ngram_sizes = [
        size for (size,) in known_lookup.table.select("width").distinct().collect()
    ]

    texts_df = docs_df.select(*document_key(), "text")
    hashes_expr = "transform(pieces, (piece, i) -> xxhash64(transform(sequence(i, i + width - 1), j -> get(pieces, j))))"
    ngrams_df = (
        texts_df.select(*DOCUMENT_KEY, tokenize("text"))
        .withColumn("width", F.explode(F.lit(ngram_sizes).cast("array<int>")))
        .selectExpr(*DOCUMENT_KEY, f"explode(array_distinct({hashes_expr})) as run")
    )
    candidate_lookup = Lookup(
        known_lookup.join(ngrams_df, ["run"]).select(*DOCUMENT_KEY, "value").distinct()
    )
    escaped_value = F.regexp_replace("value", r"\p{Punct}", r"\\$0")
    regex = F.concat(
        F.lit("(?="),
        escaped_value,
        F.lit(f"){_WORD_BOUNDARY_REGEX}"),
        escaped_value,
        F.lit(_WORD_BOUNDARY_REGEX),
    )
    split_expr = _split_on_regex(DISCOVERED_KIND, F.col("value"), regex, listed=True)
    return candidate_lookup.join(texts_df, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, F.inline(F.array(split_expr))
    )


def _compute_match_offsets(splits_df: DataFrame) -> DataFrame:
    """Return one row per match with its character and byte offsets.

    Spark does not report match positions, so they are computed as running sums of match and gap lengths.
    """
    split_key = [*DOCUMENT_KEY, "kind", "finder", "listed"]
    matches_df = (
        splits_df.withColumn("next_gap", F.slice("gap", 2, F.array_size("value")))
        .select(
            *split_key,
            F.posexplode(F.arrays_zip("value", "gap", "next_gap")).alias(
                "number", "match"
            ),
        )
        .filter("match.value is not null")
        .selectExpr(
            *[*split_key, "number", "match.value"],
            "length(match.gap) + length(match.value) as characters",
            "octet_length(match.gap) + octet_length(match.value) as bytes",
            f"right(match.gap, {_CONTEXT_CHARACTERS}) as before",
            f"left(match.next_gap, {_CONTEXT_CHARACTERS}) as after",
        )
        .repartition(*DOCUMENT_KEY)
        .distinct()
    )
    running_window = Window.partitionBy(*split_key).orderBy("number")
    return matches_df.withColumns(
        {
            "end": F.sum("characters").over(running_window),
            "end_byte": F.sum("bytes").over(running_window),
        }
    ).withColumns(
        {
            "start": F.expr("end - length(value)"),
            "start_byte": F.expr("end_byte - octet_length(value)"),
        }
    )


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")
    has_valid_octets = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    # The Luhn check doubles every second digit from the right, and adds up the digits of the results.
    weighted_digits = F.transform(
        F.reverse(digits), lambda digit, i: digit * (1 + i % 2)
    )
    passes_luhn = (
        F.aggregate(
            weighted_digits,
            F.lit(0),
            lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n),
        )
        % 10
        == 0
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", F.array_size(digits).between(16, 19) & passes_luhn)
        .when(kind == "phone", F.array_size(digits).between(8, 15))
        .when(kind == DISCOVERED_KIND, F.length(value) >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(True)
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, the previous two words, and the words on both sides, where present."""
    left_words, right_words = (
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        for context in (before, after)
    )
    second_prev_word, prev_word, next_word = (
        F.try_element_at(words, F.lit(n))
        for words, n in [(left_words, -2), (left_words, -1), (right_words, 1)]
    )
    return F.array_compact(
        F.array(
            F.concat(prev_word, F.lit(" _")),
            F.concat(second_prev_word, F.lit(" "), prev_word, F.lit(" _")),
            F.concat(prev_word, F.lit(" _ "), next_word),
        )
    )


def _learn_trusted_patterns(
    mentions_df: DataFrame, bootstrap: BootstrapConfig
) -> Lookup:
    """Iteratively score the bipartite graph of patterns and identifiers, and return the trusted patterns.

    Edges are deduplicated, so repeated passages do not inflate confidence.
    """
    edges_df = stage(
        mentions_df.select(F.explode("patterns").alias("pattern"), "instance", "seed")
        .groupBy("pattern", "instance")
        .agg(F.bool_or("seed").alias("seed"))
    )
    folders = rolling_folders(mentions_df.sparkSession, live=3)
    trusted_patterns = _select_confident_patterns(
        edges_df.withColumn("score", F.col("seed").cast("double")),
        bootstrap,
        next(folders),
    )
    previous_count = 0
    for _ in range(bootstrap.iterations - 1):
        if (current_count := trusted_patterns.table.count()) == previous_count:
            break
        scored_edges_df = _score_edges(edges_df, trusted_patterns, next(folders))
        previous_count = current_count
        trusted_patterns = _select_confident_patterns(
            scored_edges_df, bootstrap, next(folders)
        )
    return trusted_patterns


def _select_confident_patterns(
    scored_edges_df: DataFrame, bootstrap: BootstrapConfig, folder: OwnFolder
) -> Lookup:
    """Return each `pattern` whose `confidence`, the smoothed mean of its edge scores, meets the threshold."""
    # Decimal sums are order-independent, so the result is deterministic for a pattern at the threshold.
    confidence = F.sum(F.col("score").cast("decimal(24, 9)")) / (
        F.count("*") + bootstrap.doubt
    )
    patterns_df = scored_edges_df.groupBy("pattern").agg(
        confidence.cast("double").alias("confidence")
    )
    return Lookup(
        patterns_df.filter(F.col("confidence") >= bootstrap.min_confidence), folder
    )


def _score_edges(
    edges_df: DataFrame, trusted_patterns: Lookup, folder: OwnFolder
) -> DataFrame:
    """Add the identifier's `score` to each edge. A score never feeds back into the pattern it came from.

    A single pattern or identifier may account for a large share of the edges, so both joins handle skewed keys.
    """
    best_patterns_df = (
        trusted_patterns.join(edges_df, ["pattern"])
        .groupBy("instance")
        .agg(F.expr("max(struct(confidence, pattern)) as best"))
    )
    score = F.expr(
        "case when seed then 1.0 when best.pattern != pattern then best.confidence else 0.0 end"
    )
    return (
        Lookup(best_patterns_df, folder)
        .join(edges_df, ["instance"], "left")
        .withColumn("score", score)
    )
