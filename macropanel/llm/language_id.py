"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. Inference is a single pass with no
shuffle: each text is split into fixed-length windows whose predictions are averaged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substr,
    when,
    xxhash64,
)

from macropanel.llm.arrays import lengths_to_offsets
from macropanel.llm.byte_cnn import ByteCnn, to_windows, train
from macropanel.llm.frames import (
    random_fraction,
    require_positive,
    limit_arrow_batch_size,
)
from macropanel.llm.texts import chunk_slices, text_bytes
from macropanel.operators.joins import lookup_join

UNDETERMINED = "und"

# Lookup table that counts ASCII letters and all non-ASCII bytes as letters.
_LETTER_BYTES = bytes(byte >= 128 or chr(byte).isalpha() for byte in range(256))


def has_letter() -> Column:
    """Return whether the ``text`` column contains a letter in any script."""
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their trained network. Both are unset if there was no labelled text."""

    languages: tuple[str, ...] = ()
    network: ByteCnn | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, averaged over all windows.

        Windows are weighted by letter count, so numeric tables and padding carry no weight.
        """
        windows, window_counts = to_windows(texts.to_numpy(zero_copy_only=False))
        is_letter = np.frombuffer(windows.tobytes().translate(_LETTER_BYTES), np.uint8)
        letter_counts = is_letter.reshape(windows.shape).sum(
            axis=1, keepdims=True, dtype=np.int32
        )
        weighted_probs = np.zeros((len(texts), len(self.languages)))
        weighted_probs[window_counts > 0] = np.add.reduceat(
            self.network.probabilities(windows) * letter_counts,
            lengths_to_offsets(window_counts[window_counts > 0])[:-1],
        )
        total_weight = weighted_probs.sum(axis=1)
        labels = pa.array([UNDETERMINED, *self.languages])
        language = labels.take(
            np.where(total_weight > 0, weighted_probs.argmax(axis=1) + 1, 0)
        )
        score = weighted_probs.max(axis=1) / np.where(total_weight > 0, total_weight, 1)
        return pa.StructArray.from_arrays([language, score], ["language", "score"])


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 4000,
    excerpt_bytes: int = 2048,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Training uses at most ``max_documents`` distinct texts, roughly balanced across languages, and
    a random excerpt of at most ``excerpt_bytes`` from each. The sample depends only on the texts,
    the labels and the seed, so reruns produce the same model.
    """
    require_positive(
        max_documents=max_documents, excerpt_bytes=excerpt_bytes, steps=steps
    )
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    max_offset = greatest(octet_length("text") - excerpt_bytes, lit(0))
    start = pmod(xxhash64("text", lit(seed)), max_offset + 1).cast("int") + 1
    sample = (
        lookup_join(labelled, labelled.groupBy("lang").count(), ["lang"])
        .withColumn("rank", random_fraction(seed, "text") * col("count"))
        .filter((col("rank") < max_documents) & has_letter())
        .select(
            "rank",
            "lang",
            substr(text_bytes(), start, lit(excerpt_bytes)).alias("text"),
        )
        .distinct()
        .orderBy("rank", "lang", "text")
        .limit(max_documents)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel()
    languages, label_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return LanguageModel(
        tuple(languages), train(sample["text"].to_pylist(), label_ids, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted solely from the full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first by name.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    limit_arrow_batch_size(docs)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a downstream filter.
    prediction = predict.asNondeterministic()(
        when(has_letter(), text_bytes()).otherwise(lit(b""))
    )
    return docs.withColumn("lang_pred", prediction).withColumns(
        {"lang_pred": col("lang_pred.language"), "score": col("lang_pred.score")}
    )
