"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed character n-grams.
A binary classifier for two similar languages can focus on the features that distinguish them.
Each classifier is trained in a separate task on a bounded sample.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundtime.llm.batches import limit_arrow_batch_size, iter_bounded_slices

UNDETERMINED = "und"

# Language families and the ISO 639-1 codes of their widely written members.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en is nl no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayo-polynesian": "id jv ms tl",
    "romance": "ca es fr gl it pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr uz",
}

# Cap the number of labels, since the classifier count is quadratic in the number of families.
MAX_LANGUAGES = 200

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
_TEXT_BATCH_SIZE = 64
# 2^32 divided by the golden ratio, an odd multiplier that mixes bits well.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
# Sigmoid slope that gives a text on the SVM's margin boundary a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0
_MAX_EPOCHS, _TOLERANCE = 30, 0.02

# One class of a binary classifier: a whole family or a single language.
LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The learned `families` and the SVM weights for each class pair. The first class of a pair is positive."""

    families: list[LanguageGroup]
    machines: dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature row's language and score (family confidence times language confidence)."""
        languages = np.full(len(features), UNDETERMINED, object)
        scores = np.zeros(len(features))
        if self.families:
            family_indices, family_confidence = self._tournament(
                features, self.families
            )
            family_indices[~features.any(axis=1)] = -1
            for family_index, family in enumerate(self.families):
                mask = family_indices == family_index
                language_indices, confidence = self._tournament(
                    features[mask], [(language,) for language in family]
                )
                languages[mask], scores[mask] = (
                    np.take(family, language_indices),
                    family_confidence[mask] * confidence,
                )
        return languages, scores

    def _tournament(
        self, features: np.ndarray, classes: Sequence[LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and confidence of the class with the largest minimum margin for each row.

        This always selects the class that wins all its pairwise comparisons, if there is one.
        """
        min_margins = np.full((len(classes), len(features)), np.inf)
        for (i, positive_class), (j, negative_class) in combinations(
            enumerate(classes), 2
        ):
            margins = np.einsum(
                "ij,j->i", features, self.machines[positive_class, negative_class]
            )
            min_margins[i], min_margins[j] = np.minimum(
                min_margins[i], margins
            ), np.minimum(min_margins[j], -margins)
        return min_margins.argmax(axis=0), 1 / (
            1 + np.exp(-_CONFIDENCE_SLOPE * min_margins.max(axis=0))
        )


def fit(
    labelled_df: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    sample_per_side: int = 1000,
    penalty: float = 10.0,
) -> LanguageModel:
    """Train on the `text` and `lang` columns, using at most `sample_per_side` texts per class of each classifier.

    Sampling is deterministic, based on a hash of id and text. Rows with a null `lang` or no letters are
    ignored. A language missing from `families` forms its own family. With no valid rows, the model
    always predicts `und`. `penalty` is the SVM's C parameter, the cost of a margin violation.
    """
    valid_df = labelled_df.select("doc_id", "text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    language_groups = _group_languages(counts, families)
    class_pairs = list(combinations(language_groups, 2))
    for family in language_groups:
        class_pairs += combinations([(language,) for language in family], 2)
    if not class_pairs:
        return LanguageModel(language_groups, {})

    def fit_classifier(key: tuple, sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("place", "ascending"), ("sign", "ascending")])
        features = [
            row
            for batch in _extract_features(
                sample["text"].combine_chunks(), _build_letter_table()
            )
            for row in batch
        ]
        weights = _fit_linear_svm(features, sample["sign"].to_pylist(), penalty)
        return pa.table({"contest": [key[0]], "weights": [weights.tobytes()]})

    samples_df = _sample_training_texts(valid_df, class_pairs, counts, sample_per_side)
    grouped_samples = samples_df.repartitionById(len(class_pairs), "contest").groupBy(
        "contest"
    )
    classifiers = dict.fromkeys(class_pairs, np.zeros(1 << _FEATURE_BITS, np.float32))
    for pair_index, weights in grouped_samples.applyInArrow(
        fit_classifier, "contest int, weights binary"
    ).collect():
        classifiers[class_pairs[pair_index]] = np.frombuffer(weights, np.float32)
    return LanguageModel(language_groups, classifiers)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, predicted from the full `text` only.

    Null texts and texts without letters get `und` with score 0. Ties go to the first family and language
    in code order. Existing output columns are overwritten; other columns and duplicate rows are preserved.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = _build_letter_table()
        for texts in batches:
            languages, scores = map(
                np.concatenate,
                zip(*map(model.predict, _extract_features(texts, letter_table))),
            )
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
            )

    limit_arrow_batch_size(docs_df.sparkSession)
    # Mark the UDF nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    predictions_df = docs_df.withColumn(
        "lang_pred", predict.asNondeterministic()(F.make_valid_utf8("text"))
    )
    return predictions_df.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def _group_languages(
    languages: Mapping[str, int], families: Mapping[str, str]
) -> list[LanguageGroup]:
    family_by_code = {
        code: frozenset(codes.split())
        for codes in families.values()
        for code in codes.split()
    }
    groups = defaultdict(tuple)
    for language in sorted(languages):
        groups[family_by_code.get(language, language)] += (language,)
    return list(groups.values())


def _sample_training_texts(
    valid_df: DataFrame,
    class_pairs: list[tuple[LanguageGroup, LanguageGroup]],
    counts: Mapping[str, int],
    sample_size: int,
) -> DataFrame:
    """Sample up to `sample_size` texts per class of each pair, downsampling before any text is shuffled."""
    fractions = [
        {
            "lang": language,
            "contest": np.int32(pair_index),
            "sign": label,
            "share": sample_size / len(group) / counts[language],
        }
        for pair_index, pair in enumerate(class_pairs)
        for label, group in zip((1, -1), pair)
        for language in group
    ]
    # Small enough to broadcast: at most one row per ordered pair of languages.
    fractions_df = F.broadcast(
        valid_df.sparkSession.createDataFrame(pa.Table.from_pylist(fractions))
    )
    hashed_df = valid_df.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id", "text"), 1 << 52) / (1 << 52)
    ).join(fractions_df, "lang")
    rank = F.row_number().over(
        Window.partitionBy("contest", "sign").orderBy("lot", "text")
    )
    sampled_df = (
        hashed_df.filter("lot < share")
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
    )
    return sampled_df.select(
        "contest", "sign", "place", F.make_valid_utf8("text").alias("text")
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def _extract_features(
    texts: pa.Array, letter_table: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of feature vectors: the square roots of each text's relative hashed n-gram frequencies.

    Vectors have unit length, or are zero for texts without letters. An n-gram lies within one run of
    letters and may include the boundary before or after it.
    """
    for batch_slice in iter_bounded_slices(
        texts, max_bytes=1 << 17, max_rows=_TEXT_BATCH_SIZE
    ):
        padded = [
            f" {text} "
            for text in pc.utf8_lower(texts[batch_slice].fill_null("")).to_pylist()
        ]
        code_points = letter_table.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        row_offsets = np.repeat(
            np.arange(len(padded), dtype=np.uint32) << _FEATURE_BITS,
            list(map(len, padded)),
        )
        is_letter = code_points > 0

        counts = np.zeros(len(padded) << _FEATURE_BITS, np.float32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[length - 1 :]
            ) * _GOLDEN_RATIO_32
            letter_masks = [
                is_letter[offset : offset + len(hashes)] for offset in range(length)
            ]
            is_valid = (
                functools.reduce(np.logical_and, letter_masks[1:-1])
                if length > 2
                else letter_masks[0] | letter_masks[-1]
            )
            flat_indices = row_offsets[: len(hashes)] | (hashes >> (32 - _FEATURE_BITS))
            np.add.at(counts, flat_indices[is_valid], np.float32(1))
        counts = counts.reshape(len(padded), -1)
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_linear_svm(
    features: list[np.ndarray], labels: list[int], penalty: float
) -> np.ndarray:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    There is no bias term, so a text that resembles neither class gets a margin near zero.
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    alphas = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)):
            margin_violation = 1 - labels[i] * float(features[i] @ weights)
            step = min(max(margin_violation, -alphas[i]), penalty - alphas[i])
            if step:
                alphas[i] += step
                weights += step * labels[i] * features[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
