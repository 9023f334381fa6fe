"""License detection: classify each paragraph by license family with logistic regression, then confirm with templates.

The features are the word unigrams and bigrams of the license templates, so the model size is small
and independent of the corpus. The model is embedded as literals in column expressions, so scoring needs no shuffle.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    exp,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from gageledger.llm.columns import constant, deterministic_uniform, let, text_or_empty
from gageledger.llm.license_templates import templates
from gageledger.operators.ordered import number_rows
from gageledger.runtime import materialize

# A paragraph ends at a line break after the end of a sentence, or at a blank line. Wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)\s*+"
_BUCKETS = 1024
_VARIANTS_PER_TEMPLATE = 12
_WORD_DROPOUT = 0.06
_HOLDOUT_FRACTION = 0.25
# A sampled paragraph this similar to a template may be a real license notice, so it is not used as a negative example.
_SUSPECT_SIMILARITY = 0.4
_LOGIT_SCALES = (0.5, 0.7, 1.0, 1.2, 1.4, 1.7, 2.0, 3.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
_FITTING_TASKS = 2


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from template n-grams to feature indices, split into hash `buckets` for constant-time lookups.

    `templates` holds the normalized feature weights per family and template. Weights are inversely
    proportional to the number of families using a feature, so a license name outweighs "licensed under".
    """

    size: int
    buckets: list[dict[str, int]]
    templates: list[list[list[dict]]]

    def features(self, words: Column) -> Column:
        """Return the distinct feature indices of the in-vocabulary n-grams in an array of words."""
        buckets = constant(self.buckets, "array<map<string, int>>")
        indices = transform(
            _grams(words),
            lambda gram: try_element_at(buckets[_hash_bucket(gram)], gram),
        )
        return array_distinct(array_compact(indices))

    def similarity(self, features: Column, label: Column) -> Column:
        """Return the largest fraction of any template of family `label` that is contained in `features`.

        Uses the lower of weighted and unweighted containment, so neither common words nor one rare word cause a match.
        """

        def compute_containment(template: Column) -> Column:
            matched = F.filter(
                template, lambda gram: array_contains(features, gram["feature"])
            )
            return let(
                matched,
                lambda grams: least(
                    _array_sum(grams["share"]), F.size(grams) / F.size(template)
                ),
            )

        template_weights = constant(
            self.templates, "array<array<array<struct<feature: int, share: double>>>>"
        )
        return array_max(transform(template_weights[label], compute_containment))


@dataclass(frozen=True)
class LicenseModel:
    """A multinomial logistic regression. `weights` has a row per feature, and label 0 is the unknown class."""

    families: list[str]
    vocabulary: Vocabulary
    weights: list[list[float]]
    intercepts: list[float]

    def logits(self, features: Column) -> Column:
        weights = constant(self.weights, "array<array<double>>")
        intercepts = constant(self.intercepts, "array<double>")
        return aggregate(
            features,
            intercepts,
            lambda acc, k: zip_with(acc, weights[k], lambda a, b: a + b),
        )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Add `license_findings`: the paragraphs classified as a known family with at least `min_probability`.

    Each finding has the zero-based `paragraph` index, the `family`, its calibrated `probability`,
    the `similarity` to the nearest template of that family, and a `confirmed` flag that is set when
    the similarity is at least `min_similarity`. A paragraph has at most one family. Ties resolve
    to the unknown class, then to the first family.

    Null or empty text yields no findings, and text length is unlimited. Duplicate rows get identical
    results. An existing `license_findings` column is overwritten and all other columns are
    preserved. Empty input yields empty output.
    """

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def build_finding(features: Column, probabilities: Column) -> Column:
            top_probability = array_max(probabilities)
            label = array_position(probabilities, top_probability).cast("int") - 1
            similarity = F.round(model.vocabulary.similarity(features, label), 6)
            fields = struct(
                index.alias("paragraph"),
                lit(model.families)[label].alias("family"),
                F.round(top_probability, 6).alias("probability"),
                similarity.alias("similarity"),
            )
            return when((label > 0) & (top_probability >= min_probability), fields)

        return let(
            model.vocabulary.features(_extract_words(paragraph)),
            lambda features: let(
                _softmax(model.logits(features)),
                lambda probs: build_finding(features, probs),
            ),
        )

    findings = array_compact(transform(_split_paragraphs(), classify_paragraph))
    flagged_findings = transform(
        findings, lambda x: x.withField("confirmed", x["similarity"] >= min_similarity)
    )
    return docs.withColumn("license_findings", flagged_findings)


def fit_license_model(
    docs: DataFrame, *, background_paragraphs: int = 2000, iterations: int = 40
) -> LicenseModel:
    """Train the classifier on the license templates, adding corpus paragraphs as unknown-class examples.

    At most `background_paragraphs` paragraphs are sampled from `docs`, which may be empty. Each
    template is augmented with word dropout, and half of its variants are also mixed with a sampled
    paragraph. A quarter of all examples is held out to calibrate the probabilities.
    """
    by_family = templates()
    labelled = [
        {"label": label, "text": text}
        for label, texts in enumerate(by_family.values())
        for text in texts
    ]
    templates_df = _create_literal_df(
        docs.sparkSession, labelled, "label: int, text: string"
    )
    vocabulary = _build_vocabulary(templates_df)
    background = _sample_background(docs, vocabulary, background_paragraphs)
    examples = materialize(
        _build_examples(templates_df, background, vocabulary).repartition(
            _FITTING_TASKS
        )
    )

    feature_names = list(map(str, range(vocabulary.size)))
    vectorizer = CountVectorizerModel.from_vocabulary(
        feature_names, inputCol="names", outputCol="vector"
    )
    training = examples.filter("NOT held_out").withColumn(
        "names", col("features").cast("array<string>")
    )
    fitted = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=iterations,
    ).fit(vectorizer.transform(training))
    weights = fitted.coefficientMatrix.toArray().T.tolist()
    intercepts = fitted.interceptVector.toArray().tolist()
    return _calibrate_model(
        LicenseModel(list(by_family), vocabulary, weights, intercepts),
        examples.filter("held_out"),
    )


def _split_paragraphs() -> Column:
    return split(text_or_empty(), _PARAGRAPH_BREAK)


def _extract_words(paragraph: Column) -> Column:
    normalized = F.replace(lower(paragraph), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _grams(words: Column) -> Column:
    """Return the unigrams and bigrams of `words`. The last word has no successor, so it appears twice."""
    return let(
        words,
        lambda ws: concat(
            ws, transform(ws, lambda w, k: concat_ws(" ", w, get(ws, k + 1)))
        ),
    )


def _hash_bucket(gram: Column) -> Column:
    return pmod(F.hash(gram), lit(_BUCKETS))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _softmax(logits: Column) -> Column:
    exps = let(
        logits,
        lambda xs: let(
            array_max(xs), lambda x_max: transform(xs, lambda x: exp(x - x_max))
        ),
    )
    return let(
        exps,
        lambda xs: let(
            _array_sum(xs), lambda total: transform(xs, lambda x: x / total)
        ),
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        inline(constant(rows, f"array<struct<{fields}>>"))
    )


def _build_vocabulary(templates_df: DataFrame) -> Vocabulary:
    grams_col = array_distinct(_grams(_extract_words(col("text"))))
    rows = templates_df.select(
        "label", map_from_arrays(grams_col, transform(grams_col, _hash_bucket))
    ).collect()
    bucket_ids = {gram: bucket for _, grams in rows for gram, bucket in grams.items()}
    feature_ids = {gram: feature for feature, gram in enumerate(sorted(bucket_ids))}
    buckets = [{} for _ in range(_BUCKETS)]
    for gram, feature in feature_ids.items():
        buckets[bucket_ids[gram]][gram] = feature
    n_families = Counter(
        gram for _, gram in {(label, gram) for label, grams in rows for gram in grams}
    )
    weights = defaultdict(list)
    for label, grams in rows:
        total = sum(1 / n_families[gram] for gram in grams)
        weights[label].append(
            [
                {"feature": feature_ids[gram], "share": 1 / n_families[gram] / total}
                for gram in grams
            ]
        )
    return Vocabulary(
        len(feature_ids), buckets, [weights[label] for label in sorted(weights)]
    )


def _sample_background(
    docs: DataFrame, vocabulary: Vocabulary, max_paragraphs: int
) -> DataFrame:
    """Return the `features` of a bounded sample of paragraphs, excluding those similar to a known family's template."""
    sampled_docs = docs.filter(
        deterministic_uniform("doc_id", "text") < max_paragraphs / max(docs.count(), 1)
    )
    sample = (
        sampled_docs.select(explode(_split_paragraphs()).alias("text"))
        .distinct()
        .orderBy(deterministic_uniform("text"))
        .limit(max_paragraphs)
    )
    featurized = materialize(
        sample.select(
            vocabulary.features(_extract_words(col("text"))).alias("features")
        )
    )
    labels = sequence(lit(1), lit(len(vocabulary.templates) - 1))
    is_similar = exists(
        labels,
        lambda label: vocabulary.similarity(col("features"), label)
        >= _SUSPECT_SIMILARITY,
    )
    return featurized.filter(~is_similar)


def _build_examples(
    templates_df: DataFrame, background: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    background, n_background = number_rows(background, "partner")
    variant = col("variant")
    words = F.filter(
        _extract_words(col("text")),
        lambda _, index: deterministic_uniform("text", variant, index) >= _WORD_DROPOUT,
    )
    background_id = when(
        variant % 2 == 1, pmod(xxhash64("text", variant), lit(max(n_background, 1))) + 1
    )
    variants = (
        templates_df.withColumn(
            "variant", explode(sequence(lit(1), lit(_VARIANTS_PER_TEMPLATE)))
        )
        .withColumn("partner", background_id)
        .join(background, "partner", "left")
        .withColumn(
            "features",
            array_union(vocabulary.features(words), coalesce("features", array())),
        )
        .select(
            "label",
            "features",
            (variant <= _HOLDOUT_FRACTION * _VARIANTS_PER_TEMPLATE).alias("held_out"),
        )
    )
    return variants.union(
        background.select(
            lit(0), "features", deterministic_uniform("partner") < _HOLDOUT_FRACTION
        )
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search the logit scale and unknown-class shift that minimize held-out log loss, and apply them."""
    grid = [
        {"sharpness": scale, "shift": shift}
        for scale, shift in product(_LOGIT_SCALES, _UNKNOWN_SHIFTS)
    ]
    trials = held_out.select(
        "label", model.logits(col("features")).alias("logits")
    ).select(
        "*", inline(constant(grid, "array<struct<sharpness: double, shift: double>>"))
    )
    probs = _softmax(
        expr("transform(logits, (logit, k) -> sharpness * logit + IF(k = 0, shift, 0))")
    )
    losses = trials.groupBy("sharpness", "shift").agg(
        avg(-log(probs[col("label")] + 1e-12)).alias("loss")
    )
    scale, shift, _ = losses.orderBy("loss", "sharpness", "shift").first()
    return replace(
        model,
        weights=[[round(scale * weight, 3) for weight in row] for row in model.weights],
        intercepts=[
            scale * intercept + shift * (label == 0)
            for label, intercept in enumerate(model.intercepts)
        ],
    )
