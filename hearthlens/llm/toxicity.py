"""Toxicity classifier: a recurrent network scores each window of a text, and the most toxic one drives the result.

Labels are per document, so training alternates between two steps. Spark scores all windows in the labelled sample
and returns each document's most toxic one; the network is then trained on those passages with the document labels.
A single window may not separate the classes, because clean texts occasionally use the same words, so a final step
fits pooling weights that determine how much supporting evidence is needed from the other windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.arrays import explode_indices
from hearthlens.llm.corpus import (
    Columns,
    limit_arrow_batch_bytes,
    iter_chunks,
    sample_labelled_texts,
    select_labels,
    map_chunks,
    lists_to_matrix,
    release_memory,
    select_texts,
)
from hearthlens.llm.evidence import Evidence
from hearthlens.llm.minhash import MinHash
from hearthlens.llm.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    initial_weights,
    sigmoid,
)
from hearthlens.llm.windows import Spellings, SlidingWindows, split_words
from hearthlens.operators.joins import prepare_lookup_table
from hearthlens.workspace import materialize, get_parallelism, short_lived_shuffles

_CHUNK_BYTES = 2 * 2**20
_SCORING_BATCH_WINDOWS = 1024
# Weights for the summary features that make a text's score depend only on its most toxic window.
_MAX_POOLING_WEIGHTS = np.array([1.0, 0.0, 0.0, 0.0])


@dataclass(frozen=True)
class ToxicitySettings:
    """Network architecture and training hyperparameters.

    ``max_training_rows`` caps the number of labelled training documents, and hence the passages collected to the
    driver. Every word and n-gram is hashed to one of ``buckets`` learned embeddings, whose first component is
    initialised from its evidence in the sample. Embeddings use a low learning rate to avoid overfitting on rare words.
    """

    window: int = 32
    stride: int = 24
    embedding: int = 4
    hidden: int = 8
    buckets: int = 2**16
    max_training_rows: int = 16_000
    passes: int = 2
    steps_per_pass: int = 150
    batch_windows: int = 128
    learning_rate: float = 0.02
    embedding_rate: float = 0.0001
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "The stride must be from 1 to the window's width, or words would go unread."
            )


class _WindowBatcher:
    """Splits texts into sliding windows and batches them for the network."""

    def __init__(self, texts: pa.Array, model: "ToxicityModel"):
        words = split_words(texts)
        self.numbers, vocabulary = words.vocabulary()
        self.spellings = Spellings.of(
            vocabulary,
            model.settings.buckets,
            lambda keys: 2 * model.evidence.chances(keys),
        )
        self.windows = SlidingWindows(
            words, model.settings.window, model.settings.stride
        )
        self._weights = model.weights

    def evidence(self) -> np.ndarray:
        """Return the logit of the most toxic word in each window, for use before the network is trained."""
        probs = np.clip(
            self.spellings.embed(self._weights["embedding"][:1]).max(axis=0) / 2,
            1e-3,
            1 - 1e-3,
        )
        return np.log(probs / (1 - probs))[
            self.numbers[self.windows.steps(slice(None))[0]]
        ].max(axis=0)

    def logits(self) -> np.ndarray:
        """Return the network's logit for each window."""
        vectors = self.spellings.embed(self._weights["embedding"])
        logits = np.empty(self.windows.counts.sum())
        for start in range(0, len(logits), _SCORING_BATCH_WINDOWS):
            positions, mask = self.windows.steps(
                batch := slice(start, start + _SCORING_BATCH_WINDOWS)
            )
            inputs = vectors.take(self.numbers[positions], axis=1) * mask
            logits[batch] = ForwardPass(
                self._weights, inputs.transpose(1, 0, 2), mask
            ).logits
        return logits

    def gradients(
        self, window_idx: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> Weights:
        """Compute the gradients of the mean log loss over the selected windows.

        A random half of the words are embedded from their characters only, so the network generalises to unseen forms.
        """
        positions, mask = self.windows.steps(window_idx)
        vocab_ids, codes = np.unique(self.numbers[positions], return_inverse=True)
        spellings = self.spellings.only(vocab_ids, rng.random(len(vocab_ids)) < 0.5)
        embeddings = self._weights["embedding"]
        vectors = spellings.embed(embeddings)
        forward = ForwardPass(
            self._weights,
            (vectors.take(codes, axis=1) * mask).transpose(1, 0, 2),
            mask,
            True,
        )
        grads, input_grads = forward.gradients(
            (sigmoid(forward.logits) - labels.astype(embeddings.dtype)) / len(labels)
        )
        vector_grads = [
            np.bincount(codes[mask], feature[mask], len(vocab_ids))
            for feature in input_grads.transpose(1, 0, 2)
        ]
        return grads | {
            "embedding": spellings.gradient(embeddings, vectors, np.array(vector_grads))
        }


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram evidence together with the network weights. The settings determine the model size."""

    settings: ToxicitySettings
    evidence: Evidence
    weights: Weights

    def judge(self, texts: pa.Array, by_evidence: bool = False) -> Columns:
        """Return each text's ``score``, most toxic ``passage``, and the ``summary`` features behind the score.

        The summary holds the maximum window logit, the log1p of the expected number of toxic windows, the log1p of
        the total number of windows, and a bias term.
        """
        batcher = _WindowBatcher(texts, self)
        windows = batcher.windows
        logits = batcher.evidence() if by_evidence else batcher.logits()
        top_idx = windows.best(logits)
        has_words = windows.counts > 0
        toxic_counts = np.bincount(
            explode_indices(windows.counts)[0], sigmoid(logits), len(texts)
        )
        summaries = np.ones((len(texts), len(_MAX_POOLING_WEIGHTS)))
        summaries[has_words, :3] = np.stack(
            [logits[top_idx], *np.log1p([toxic_counts, windows.counts])[:, has_words]],
            axis=1,
        )
        return {
            "score": sigmoid(summaries @ self.weights["summary"]) * has_words,
            "passage": windows.passages(top_idx).take(
                pa.array(np.cumsum(has_words) - 1, mask=~has_words)
            ),
            "summary": list(summaries),
        }

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, a ``score`` from 0 to 1, and its most toxic window as ``passage``.

        No shuffle is needed. The windows cover every word regardless of text length, and ties go to the first
        window. A null text, or one without words, scores 0 and has a null passage. Duplicate rows and rows with
        a null id are treated as ordinary documents. Empty input gives an empty result, and other columns
        are ignored.
        """
        return _score_texts(select_texts(docs, id_col, text_col), self).drop("summary")

    def keep_clean(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Filter ``docs`` to the rows whose text scores below ``threshold``, preserving all columns.

        The input is scanned once, with no shuffle. Each row is scored on its own text regardless of id, so duplicate
        rows are all kept or all dropped. A null text, or one without words, scores 0.
        """
        limit_arrow_batch_bytes(docs.sparkSession)
        model_bc: Broadcast[ToxicityModel] = docs.sparkSession.sparkContext.broadcast(
            self
        )

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = iter_chunks(pa.record_batch({"text": texts}), _CHUNK_BYTES)
                yield pa.array(
                    np.concatenate(
                        [
                            [],
                            *(
                                model_bc.value.judge(chunk["text"])["score"]
                                for chunk in chunks
                            ),
                        ]
                    )
                )
            release_memory()

        # Nondeterministic so that Spark does not push this expensive filter below a repartition meant to parallelise it.
        score_udf = F.arrow_udf(score_batches, "double").asNondeterministic()
        return docs.where(score_udf(F.coalesce(docs[text_col], F.lit(""))) < threshold)


def _score_texts(
    texts_df: DataFrame, model: ToxicityModel, by_evidence: bool = False
) -> DataFrame:
    """Replace ``text`` with ``score``, ``passage`` and ``summary``, passing the other columns through."""
    model_bc: Broadcast[ToxicityModel] = texts_df.sparkSession.sparkContext.broadcast(
        model
    )
    passthrough_types = dict(texts_df.drop("text").dtypes)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        return {name: chunk[name] for name in passthrough_types} | model_bc.value.judge(
            chunk["text"], by_evidence
        )

    passthrough_ddl = ", ".join(map(" ".join, passthrough_types.items()))
    return map_chunks(
        texts_df,
        score_chunk,
        f"{passthrough_ddl}, score double, passage string, summary array<double>",
        _CHUNK_BYTES,
    )


def downweight_near_duplicates(sample: DataFrame) -> DataFrame:
    """Add a ``weight`` to each row of a bounded sample: 1/k if 75% of its text occurs in k texts with the same label.

    Otherwise, rare words in near-duplicates would appear predictive of their label. MinHash signature values
    approximate a text's shingles. A text that shares only a passage with others has weight 1.
    """
    minhash = MinHash()

    def compute_signatures(chunk: pa.RecordBatch) -> Columns:
        signatures = minhash.signatures(minhash.shingle_sets(chunk["text"]))
        return {
            "doc_id": chunk["doc_id"],
            "signature": list(signatures ^ chunk["label"].to_numpy()[:, None]),
        }

    signatures_df = materialize(
        map_chunks(sample, compute_signatures, "doc_id long, signature array<long>")
    )
    entries = signatures_df.selectExpr("doc_id", "explode(signature) AS entry")
    entry_counts = entries.join(
        prepare_lookup_table(entries.groupBy("entry").count().where("count > 1")),
        "entry",
        "left",
    )
    num_copies = F.expr(
        f"percentile_disc({1 - minhash.min_percent / 100}) WITHIN GROUP (ORDER BY nvl(count, 1))"
    )
    return sample.join(
        F.broadcast(
            entry_counts.groupBy("doc_id").agg((1 / num_copies).alias("weight"))
        ),
        "doc_id",
    )


def _init_model(
    sample: DataFrame, settings: ToxicitySettings, rng: np.random.Generator
) -> ToxicityModel:
    embeddings = rng.normal(0, 0.01, (settings.embedding, settings.buckets)).astype(
        np.float32
    )
    weights = initial_weights(2 * settings.embedding, settings.hidden, rng)
    embeddings[0], weights["output"][:] = 0, 0
    weights |= {"embedding": embeddings, "summary": _MAX_POOLING_WEIGHTS.copy()}
    return ToxicityModel(settings, Evidence.of(sample), weights)


def _most_toxic_passages(
    sample: DataFrame, model: ToxicityModel, by_evidence: bool = False
) -> pa.Table:
    """Collect the most toxic passage of each document in the bounded sample, sorted by descending score."""
    scored = _score_texts(
        sample.select("label", "weight", "text"), model, by_evidence
    ).where("passage IS NOT NULL")
    # Round for reproducibility: a score's least significant bits depend on the batch it was computed in.
    passages = scored.withColumns(
        {"score": F.round("score", 2), "draw": F.xxhash64("passage", "label")}
    ).toArrow()
    return passages.sort_by(
        [("score", "descending"), ("draw", "ascending"), ("weight", "ascending")]
    )


def _train_window_model(
    model: ToxicityModel, optimiser: Adam, passages: pa.Table, rng: np.random.Generator
) -> None:
    """Train on mini-batches of toxic passages, clean passages and hard negatives (the highest-scoring clean ones).

    Toxic documents with a low score are rarely sampled, since their passage probably does not explain the label.
    """
    settings = model.settings
    batcher = _WindowBatcher(passages["passage"].combine_chunks(), model)
    labels = passages["label"].to_numpy()
    toxic_idx = np.flatnonzero(labels == 1)
    clean_idx = np.flatnonzero(labels == 0)
    sample_weights = passages["weight"].to_numpy() * np.where(
        (labels == 1) & (passages["score"].to_numpy() <= 0.2), 0.01, 1
    )
    pools = [
        pool
        for pool in (toxic_idx, toxic_idx, clean_idx, clean_idx[: len(clean_idx) // 4])
        if len(pool)
    ]
    sample_from = partial(rng.choice, size=settings.batch_windows // 4)
    for _ in range(settings.steps_per_pass if pools else 0):
        batch_idx = np.concatenate(
            [
                sample_from(pool, p=sample_weights[pool] / sample_weights[pool].sum())
                for pool in pools
            ]
        )
        optimiser.step(batcher.gradients(batch_idx, labels[batch_idx], rng))


def _fit_pooling_weights(model: ToxicityModel, passages: pa.Table) -> None:
    """Fit the weights of the summary features, regularised towards max pooling and assuming 1% label noise."""
    summaries = lists_to_matrix(passages["summary"])
    signs = 2 * passages["label"].to_numpy() - 1
    weights = model.weights["summary"]
    optimiser = Adam(model.weights, {"summary": 0.05})
    for _ in range(500):
        p_correct = sigmoid(signs * (summaries @ weights))
        logit_grads = (
            passages["weight"].to_numpy()
            * signs
            * 0.98
            * p_correct
            * (1 - p_correct)
            / (0.01 + 0.98 * p_correct)
        )
        optimiser.step(
            {"summary": weights - _MAX_POOLING_WEIGHTS - logit_grads @ summaries}
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: ToxicitySettings | None = None,
) -> ToxicityModel:
    """Train on at most ``settings.max_training_rows`` full labelled documents, sampled by id.

    Every sampled document is used; a group of near-duplicates shares the weight of a single document.
    ``labels`` has ``id_col`` and ``label_col``. Labels that are null, are not 0 or 1, or match no document are
    ignored, and a duplicate id counts once. If there are no labels, every text with words scores 0.5.
    """
    settings = settings or ToxicitySettings()
    rng = np.random.default_rng(settings.seed)
    texts = select_texts(docs, id_col, text_col)
    with short_lived_shuffles(docs.sparkSession):
        valid_labels = select_labels(labels, id_col, label_col)
        sample = sample_labelled_texts(
            texts, valid_labels, settings.max_training_rows, settings.seed
        )
        sample = materialize(
            downweight_near_duplicates(
                materialize(sample.repartition(get_parallelism(sample), "doc_id"))
            )
        )
        model = _init_model(sample, settings, rng)
    learning_rates = dict.fromkeys(model.weights, settings.learning_rate) | {
        "embedding": settings.embedding_rate
    }
    optimiser = Adam(model.weights, learning_rates)
    for pass_idx in range(settings.passes):
        _train_window_model(
            model,
            optimiser,
            _most_toxic_passages(sample, model, by_evidence=not pass_idx),
            rng,
        )
    if passages := _most_toxic_passages(sample, model):
        _fit_pooling_weights(model, passages)
    release_memory()
    return model
