"""Language identification using unigram models over a shared, fixed vocabulary of subword pieces.

Each language has its own probability for every piece. A text's likelihood is summed over all possible segmentations,
so no language is scored with another's segmentation. The probabilities are fitted by expectation maximization (EM)
on the word counts of all labeled documents; only one value per language and piece is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull

from marketmart.llm.arrays import Words
from marketmart.llm.columns import nest_columns, unnest_columns, sanitize_text
from marketmart.llm.lattice import Vocabulary, expected_counts, log_likelihoods
from marketmart.llm.text_signals import split_words
from marketmart.llm.workers import map_texts, read_tokenizer_file, distribute_library
from marketmart.sources.scratch import materialize, short_lived_tables

UNDETERMINED = "und"
BATCH_BYTES = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with piece ``log_probabilities`` (one column per language) and language ``priors``."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray
    priors: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language.

        Pieces never cross word boundaries, so each distinct word is scored only once.
        """
        words = Words.of(texts)
        word_scores = log_likelihoods(
            self.vocabulary, words.distinct, self.log_probabilities
        )
        return np.column_stack(
            [
                np.bincount(words.owner, column[words.index], len(texts))
                for column in word_scores.T
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language for each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = self.score(texts) + np.log(self.priors)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ][has_letters]
            scores[has_letters] = (
                1
                / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                    has_letters
                ]
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


@short_lived_tables()
def fit_language_model(
    documents: DataFrame,
    vocabulary_file: str,
    label: str = "lang",
    iterations: int = 3,
    smoothing: float = 1e-3,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every document with a non-null ``label``, including duplicate rows.

    ``vocabulary_file`` is a SentencePiece model; only its pieces are used. ``smoothing`` is the fraction of probability
    mass distributed uniformly over all pieces. Languages whose texts contain no words are omitted.
    """
    if not 0 < smoothing < 1:
        raise ValueError("The smoothing is a share between 0 and 1")
    distribute_library(documents.sparkSession)
    vocabulary = Vocabulary.from_sentencepiece(read_tokenizer_file(vocabulary_file))
    language = col(label).cast("string").alias("language")
    word = explode(split_words(sanitize_text())).alias("word")
    words = documents.filter(isnotnull(label)).select(language, word)
    word_counts = materialize(words.groupBy("language", "word").count())
    language_totals = dict(
        sorted(word_counts.groupBy("language").sum("count").collect())
    )

    uniform_probs = np.full(
        (len(vocabulary.pieces), len(language_totals)), 1 / len(vocabulary.pieces)
    )
    priors = np.array(list(language_totals.values())) / max(
        sum(language_totals.values()), 1
    )
    model = LanguageModel(
        vocabulary, list(language_totals), np.log(uniform_probs), priors
    )
    for _ in range(iterations if language_totals else 0):
        piece_counts = _expected_piece_counts(word_counts, model)
        smoothed_probs = (1 - smoothing) * piece_counts / piece_counts.sum(
            axis=0
        ) + smoothing * uniform_probs
        model = replace(model, log_probabilities=np.log(smoothed_probs))
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text`` only, and its ``score`` between 0 and 1.

    Null texts and texts without letters get ``und`` with a score of 0, as does every text if the model has no
    languages. Ties go to the first language by name. Requires no shuffle and preserves duplicate rows and other columns.
    """
    prediction = map_texts(
        documents.sparkSession,
        model.predict,
        "lang_pred string, score double",
        BATCH_BYTES,
    )
    return unnest_columns(
        nest_columns(documents, prediction=prediction).select("*", "prediction.*"),
        ["lang_pred", "score"],
    )


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language under the current model (the E-step)."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros_like(model.log_probabilities)
        for batch in batches:
            for language, lang_counts, log_probs in zip(
                model.languages, piece_counts.T, model.log_probabilities.T, strict=True
            ):
                lang_batch = batch.filter(pc.equal(batch["language"], language))
                lang_counts += expected_counts(
                    model.vocabulary,
                    lang_batch["word"],
                    lang_batch["count"].to_numpy(),
                    log_probs,
                )
        nonzero_indices = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": piece_counts.flat[nonzero_indices]}
        )

    partition_counts = word_counts.mapInArrow(
        compute_partition_counts, "cell long, uses double"
    )
    totals = partition_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros_like(model.log_probabilities)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts
