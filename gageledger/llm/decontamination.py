"""Benchmark decontamination that also detects questions with substituted numbers, names and units.

Texts are normalized to templates: sequences of lowercase words in which numbers, units and names are
typed slots. Sliding windows of the document templates are hash-joined with those of the benchmark.
Aligned windows are then checked for slot consistency: the item's slot values must map one-to-one to
the document's (Baker's parameterized matching).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    initcap,
    inline_outer,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gageledger.llm.columns import (
    document_key,
    join_findings,
    text_or_empty,
    unpack_documents,
)
from gageledger.llm.key_sieve import apply_bloom_filter
from gageledger.operators.skew import skew_join
from gageledger.runtime import materialize, releasing_shuffles

# Matches words, numbers and unit symbols. Other punctuation is ignored. Plain words are tried first, for speed.
_TOKEN = r"(?! )(?:[a-z]++(?= )|[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+)*+|[\p{Sc}%°])"
# English numerals.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time, currency, etc. These may take a plural "s".
_UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie
""".split()
# Abbreviated and irregular units.
_UNIT_FORMS = """
    mm cm m km inch inches foot feet ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph usd eur gbp yen percent
""".split()
_UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_FORMS]
# Words that often start English sentences and questions. They are never treated as names, even when capitalized.
_COMMON_WORDS = """
    a after all an and are as at before but by calculate can compute determine did do does during each every explain
    find for from given has have he her his how if in is it its let my no not of on or our she so solve some suppose
    that the their then there these they this those to was we were what when where which while who why will with write
    you your
""".split()
# Identifies a pair of one document variant and one benchmark item variant.
_ALIGNMENT_KEYS = ("doc", "joined", "item", "item_joined", "n_tokens", "width")
_TITLE_CASE_FORM = 0
_SLOT_TYPES = ("<name>", "<number>", "<unit>")
_SEED_TOKENS = 5


def find_contamination(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Add `contaminated` and `matches` (see `benchmark_matches`) to every row, replacing columns with those names."""
    joined = join_findings(docs, benchmark_matches(docs, benchmark, **settings), "left")
    return unpack_documents(
        joined,
        contaminated=col("matches").isNotNull(),
        matches=coalesce("matches", array()),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `benchmark_matches` finds no match."""
    return unpack_documents(
        join_findings(
            docs,
            benchmark_matches(docs, benchmark, **settings).select("doc"),
            "left_anti",
        )
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_words: int = 3,
    min_consistency: float = 0.8,
    broadcast_bytes: int = 2**27,
) -> DataFrame:
    """Return a sorted `matches` array for each `doc` that contains items from `benchmark` (item_id, text).

    Each match has the `item_id`, the fraction of the item's tokens matched (`coverage`), and whether
    any slot value changed (`reparameterised`). Shared windows of `window` tokens must cover at least
    `min_tokens` of the item's tokens, or all of a shorter item. Windows with changed slots count only
    if they have `min_words` non-slot words and the one-to-one consistency of their alignment's slot
    values is at least `min_consistency`. Documents are scanned once. Their windows are prefiltered
    with Bloom filters of at most `broadcast_bytes` in total, then joined to the benchmark windows
    with hot keys salted.

    Texts with multi-token slots, such as "Mary Ann", "twenty-five" or "km/h", are matched both token
    by token and with those slots merged. The variant with the highest coverage of an item is reported,
    with ties going to the one with no changed slots. In Title Case most words look like names, so a
    title-cased copy is detected only if it is otherwise unchanged.

    Null and empty texts never match, nor do items with fewer than `min_words` tokens. Text length is
    unlimited. Documents and items are matched on their own text, even if their id is null or
    duplicated, and duplicate items count once. Other columns are ignored. Empty input yields no matches.
    """
    if not 1 <= min_words <= window:
        raise ValueError("min_words must be from 1 to window")
    with releasing_shuffles(docs.sparkSession):
        items = materialize(
            _build_item_templates(benchmark, window).filter(
                col("n_tokens") >= min_words
            )
        )
        widths = sorted(
            width for width, in items.select("width").distinct().collect()
        ) or [window]
        templates = _build_templates(
            docs.select(document_key(), _tokenize(text_or_empty()).alias("tokens")),
            margin=window - 1,
        )
        item_windows = materialize(
            _build_windows(items, lit(0), size("marks"), min_words).drop("tails")
        )
        templates_by_width = templates.withColumn("width", explode(lit(widths)))
        seeded_windows = _build_seeded_windows(
            templates_by_width, items, min_words, broadcast_bytes // 2
        ).drop("marks")
        doc_windows = materialize(
            _add_joined_variant_windows(
                apply_bloom_filter(seeded_windows, item_windows, broadcast_bytes // 2)
            ).drop("width")
        )
        return materialize(
            _aggregate_matches(
                _build_alignments(
                    _match_windows(doc_windows, item_windows), min_consistency
                ),
                min_tokens,
            )
        )


def _tokenize(text: Column) -> Column:
    """Split text into tokens, expanding the sharp s to "ss" so that uppercased copies still match."""
    normalized = replace(replace(text, lit("ß"), lit("ss")), lit("ẞ"), lit("SS"))
    return regexp_extract_all(normalized, lit(_TOKEN), 0)


def _build_templates(df: DataFrame, margin: int | None = None) -> DataFrame:
    """Replace `tokens` with their lowercase `values` and their `marks` (the word itself, or its slot type)."""

    def classify_token(token: Column, value: Column) -> Column:
        return (
            when(
                value.isin(*_NUMBER_WORDS, *_UNITS),
                when(value.isin(_UNITS), "<unit>").otherwise("<number>"),
            )
            .when(token.between("a", "{") | value.isin(_COMMON_WORDS), value)
            .when(token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), "<name>")
            .when(token.rlike(r"^\p{N}"), "<number>")
            .when(token.rlike(r"^[\p{Sc}%°]"), "<unit>")
            .otherwise(value)
        )

    lowercased = df.withColumn(
        "values", transform("tokens", lambda token: lower(token))
    )
    return _expand_template_variants(
        lowercased.withColumn(
            "marks", zip_with("tokens", "values", classify_token)
        ).drop("tokens"),
        margin,
    )


def _expand_template_variants(templates: DataFrame, margin: int | None) -> DataFrame:
    """Emit each original template, plus segments of its `joined` variant, in which multi-token slots are merged.

    In the original, `tails` lists the positions of tokens that continue a slot. A segment starts at
    position `first` of the joined variant and extends `margin` positions on each side of a merged
    slot; without a margin, one segment covers the whole template. Digits always start a new slot.
    A merged name takes the value of its first word, since later mentions use that word.
    """
    marks, values, tails, starts = map(col, ("marks", "values", "tails", "starts"))

    def is_continuation(index: Column) -> Column:
        return (
            marks[index].startswith("<")
            & marks[index].eqNullSafe(get(marks, index - 1))
            & ~values[index].rlike(r"^\p{N}")
        )

    def get_merged_value(position: Column) -> Column:
        parts = transform(
            sequence(starts[position], starts[position + 1] - 1),
            lambda index: values[index],
        )
        return when(
            marks[starts[position]] == "<name>", values[starts[position]]
        ).otherwise(array_join(parts, " "))

    def build_variant(*fields: Column) -> Column:
        return struct(
            *(
                f.alias(name)
                for f, name in zip(
                    fields, ("joined", "first", "marks", "values", "tails")
                )
            )
        )

    def build_segment(slot: Column) -> Column:
        radius = size(marks) if margin is None else margin
        positions = sequence(
            greatest(slot - radius, lit(0)), least(slot + radius, size(starts) - 2)
        )
        segment_marks = transform(positions, lambda position: marks[starts[position]])
        return build_variant(
            lit(True),
            positions[0],
            segment_marks,
            transform(positions, get_merged_value),
            lit(None).cast("array<int>"),
        )

    merged_slots = array_distinct(
        transform(tails, lambda index, preceding_tails: index - preceding_tails - 1)
    )
    segments = transform(
        F.slice(merged_slots, 1, 1) if margin is None else merged_slots, build_segment
    )
    boundaries = sequence(lit(0), size(marks))
    has_adjacent_slots = concat_ws("", marks).contains("><")
    candidate_positions = when(
        has_adjacent_slots, F.slice(boundaries, 1, size(marks))
    ).otherwise(array())
    return _explode_structs(
        templates.withColumn(
            "tails", F.filter(candidate_positions, is_continuation)
        ).withColumn("starts", when(size(tails) > 0, array_except(boundaries, tails))),
        concat(
            array(build_variant(lit(False), lit(0), marks, values, tails)), segments
        ),
        replacing=("marks", "values", "tails", "starts"),
    )


def _add_joined_variant_windows(windows: DataFrame) -> DataFrame:
    """Copy each window that overlaps no multi-token slot to its position in the document's joined variant."""
    no_overlap_sql = (
        "size(tails) > 0 AND NOT exists(tails, tail -> tail BETWEEN at AND at + width)"
    )
    joined_position_sql = (
        "(true AS joined, at - size(filter(tails, tail -> tail < at)) AS at)"
    )
    positions = expr(
        f"array_compact(array((joined, at), IF({no_overlap_sql}, {joined_position_sql}, NULL)))"
    )
    return _explode_structs(windows, positions, replacing=("joined", "at", "tails"))


def _explode_structs(
    df: DataFrame, structs: Column, replacing: tuple[str, ...]
) -> DataFrame:
    # Use inline_outer: with a non-outer generator, Spark would add a filter that evaluates `structs` a second time.
    return (
        df.withColumn("structs", structs)
        .drop(*replacing)
        .select("*", inline_outer("structs"))
        .drop("structs")
    )


def _build_item_templates(benchmark: DataFrame, window: int) -> DataFrame:
    """Build up to three `form`s per item (Title Case, original, lowercase), since name detection depends on case."""
    item = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    original_tokens = _tokenize(col("text"))
    lowercase_tokens = _tokenize(lower("text"))
    title_case_tokens = transform(original_tokens, lambda token: initcap(token))
    forms = posexplode(
        array_prepend(
            array_distinct(array(original_tokens, lowercase_tokens)), title_case_tokens
        )
    )
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = items.select(item, forms.alias("form", "tokens"))
    n_tokens = array_size("marks")
    variants = _build_templates(items).filter(
        (col("form") != _TITLE_CASE_FORM) | ~col("joined")
    )
    return variants.withColumns(
        {"n_tokens": n_tokens, "width": least(n_tokens, lit(window))}
    )


def _explode_positions(low: Column, high: Column, step: Column | None = None) -> Column:
    return explode(when(low <= high, sequence(low, high, step)))


def _build_windows(
    templates: DataFrame, low: Column, high: Column, min_words: int
) -> DataFrame:
    """Return the `marks`, `values` and join `key` of each `width`-token window starting `at` `low` through `high`.

    For windows with fewer than `min_words` words, the key includes the values. Slicing keeps the
    generated loop short regardless of width.
    """
    positioned = templates.withColumn(
        "at", _explode_positions(low, least(high, size("marks") - col("width")))
    )
    marks, values = (
        F.slice(name, col("at") + 1, "width") for name in ("marks", "values")
    )
    words = reduce(array_remove, _SLOT_TYPES, marks)
    key = xxhash64(marks, when(size(words) < min_words, values))
    absolute_position = col("first") + col("at")
    return positioned.withColumns(
        {"key": key, "marks": marks, "values": values, "at": absolute_position}
    ).drop("first")


def _build_seeded_windows(
    templates: DataFrame, items: DataFrame, min_words: int, broadcast_bytes: int
) -> DataFrame:
    """Build only the windows whose seed (a short n-gram of marks) passes a Bloom filter of the seeds in `items`.

    Document seeds are spaced so that each window contains exactly one, so no shared window is missed.
    """
    seed_length = least("width", lit(_SEED_TOKENS))
    seed_start = col("seed")
    stride = col("width") - seed_length + 1

    def extract_seeds(df: DataFrame, step: Column | None = None) -> DataFrame:
        positioned = df.withColumn(
            "seed", _explode_positions(lit(0), size("marks") - seed_length, step)
        )
        return positioned.withColumn(
            "key", xxhash64(F.slice("marks", seed_start + 1, seed_length))
        )

    candidate_seeds = apply_bloom_filter(
        extract_seeds(templates, stride), extract_seeds(items), broadcast_bytes
    )
    return _build_windows(
        candidate_seeds,
        greatest(seed_start - stride + 1, lit(0)),
        seed_start,
        min_words,
    ).drop("seed")


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document windows to item windows on `key`. Title Case item windows must also match on `values`."""
    verbatim_key = xxhash64("key", "values")
    doc_windows = doc_windows.withColumn("key", explode(array("key", verbatim_key)))
    item_windows = item_windows.withColumn(
        "key", when(col("form") == _TITLE_CASE_FORM, verbatim_key).otherwise(col("key"))
    )
    item_windows = item_windows.withColumnsRenamed(
        {name: f"item_{name}" for name in ("at", "values", "joined")}
    )
    return skew_join(doc_windows, item_windows, ["key"], spread_by=["doc", "at"])


def _build_alignments(window_matches: DataFrame, min_consistency: float) -> DataFrame:
    """Return the valid windows for each alignment of an item with a document, and whether any slot value changed."""
    slots_sql = "filter(arrays_zip(marks, item_values, values), slot -> startswith(slot.marks, '<'))"
    alignments = window_matches.groupBy(
        *_ALIGNMENT_KEYS, "form", col("at") - col("item_at")
    ).agg(
        collect_set("item_at").alias("windows"),
        collect_set(when(col("values") == col("item_values"), col("item_at"))).alias(
            "verbatim"
        ),
        array_distinct(flatten(collect_set(expr(slots_sql)))).alias("pairs"),
    )
    # The mapping is one-to-one if and only if each side has as many distinct values as there are distinct pairs.
    n_distinct = least(
        *(size(array_distinct(f"pairs.{side}")) for side in ("item_values", "values"))
    )
    valid_windows = when(
        n_distinct >= min_consistency * size("pairs"), col("windows")
    ).otherwise(col("verbatim"))
    return alignments.withColumns(
        {"windows": valid_windows, "changed": size(valid_windows) > size("verbatim")}
    )


def _aggregate_matches(alignments: DataFrame, min_tokens: int) -> DataFrame:
    windows = array_distinct(flatten(collect_set("windows")))
    candidates = alignments.groupBy(*_ALIGNMENT_KEYS).agg(
        windows.alias("windows"), F.max("changed").alias("reparameterised")
    )
    n_covered = expr(
        "size(array_distinct(flatten(transform(windows, at -> sequence(at, at + width - 1)))))"
    )
    match = struct(
        "item.item_id",
        (n_covered / col("n_tokens")).alias("coverage"),
        "reparameterised",
    )
    valid_matches = candidates.filter(n_covered >= least("n_tokens", lit(min_tokens)))
    best_match = max_by(
        match, struct(match["coverage"], ~col("reparameterised"))
    ).alias("match")
    per_item = valid_matches.groupBy("doc", "item").agg(best_match)
    return per_item.groupBy("doc").agg(
        sort_array(collect_list("match")).alias("matches")
    )
