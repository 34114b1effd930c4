"""Score documents by masked language model pseudo-likelihood (Salazar et al., ACL 2020).

Each token is predicted from the two tokens on either side, and a document's score is the sum of the log-probabilities.
Tokens are words and punctuation runs, with ASCII letters lower-cased. To avoid truncating the vocabulary, the
prediction uses a class-based factorisation (Goodman, ICASSP 2001):

    P(word | context) = P(word class | context) * P(word | word class)

A window network predicts the first factor. The most frequent words each get a dedicated class, and the rest are
bucketed by suffix. The second factor comes from a table of corpus-wide word counts. Only words above a relative
frequency threshold are broadcast, which bounds the broadcast size and removes hot keys from the join for the rest.

The network trains on deduplicated texts. These are hash-partitioned into rounds, and each round into shards of
bounded size. Shards train in parallel from the same weights, which are averaged after each round (McDonald et al.,
NAACL 2010). The model is therefore independent of input partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.llm.blocks import (
    iter_text_blocks,
    to_list_array,
    segment_sum,
    sanitize_text,
    with_block_columns,
)
from reelwire.llm.model_files import load_arrays, save_arrays
from reelwire.llm.tokens import (
    GOLDEN_RATIO_64,
    WORDS,
    WORDS_AND_PUNCTUATION,
    Tokens,
    split_text_bytes,
    concat_text_bytes,
    translate_bytes,
)
from reelwire.llm.window_network import CONTEXT_RADIUS, WindowNetwork
from reelwire.scratch import materialize, new_scratch_path, scratch_scope
from reelwire.sources.tables import write_table

ROUNDS = 4
SHARD_TOKENS = 1_000_000
LEARNING_RATE = 0.1
# Broadcast at most N words: those with a relative frequency of at least 1/N. This does not affect the scores.
MAX_FREQUENT_WORDS = 1 << 21

# Words are stored as 64-bit hashes whose low bits encode the word shape: 32 prefix buckets x 32 suffix buckets.
_N_ENDINGS, _N_SHAPES = 32, 1024
# Number of top words that get a dedicated class and a dedicated input symbol. Other words fall back to their shape.
_N_OWN_CLASSES, _N_OWN_SYMBOLS = 32, 1024
# Input symbol layout: 0 for padding at text boundaries, then the shapes, then the most frequent words.
_FIRST_WORD_SYMBOL = 1 + _N_SHAPES
# Additive smoothing, applied to each word count and to one out-of-vocabulary entry per class.
_PSEUDO_COUNT = 0.5
# Weights are averaged as fixed-point integers, so the result does not depend on summation order.
_WEIGHT_UNIT = 2.0**-32
_BLOCKS_PER_COUNT = 64


@dataclass(frozen=True)
class Lexicon:
    """Frequent words and their counts in descending frequency order, plus the smoothed total count per class."""

    words: pd.Index
    counts: np.ndarray
    n_own_symbols: int
    class_totals: np.ndarray

    def classes(self) -> np.ndarray:
        """Return the class of each input symbol."""
        word_classes = self.words.to_numpy()[: self.n_own_symbols] % _N_ENDINGS
        word_classes[:_N_OWN_CLASSES] = _N_ENDINGS + np.arange(
            len(word_classes[:_N_OWN_CLASSES])
        )
        return np.concatenate([[0], np.arange(_N_SHAPES) % _N_ENDINGS, word_classes])

    def stream(
        self, tokens: Tokens, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's input symbol stream and each word's frequency rank, or -1 if it is not in the lexicon."""
        ranks = self.words.get_indexer(word_hashes)
        has_word_symbol = (ranks >= 0) & (ranks < self.n_own_symbols)
        stream = np.zeros(
            len(word_hashes) + CONTEXT_RADIUS * len(tokens.bounds), np.uint16
        )
        positions = np.arange(len(word_hashes)) + CONTEXT_RADIUS * (tokens.owners() + 1)
        stream[positions] = np.where(
            has_word_symbol,
            _FIRST_WORD_SYMBOL + ranks,
            1 + (word_hashes & _N_SHAPES - 1),
        )
        return stream, ranks


@dataclass(frozen=True)
class MaskedModel:
    """Network weights, the broadcast lexicon and the materialised `(word, n)` table of all word counts."""

    weights: np.ndarray
    lexicon: Lexicon
    counts: DataFrame

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.counts, f"{path}/counts")
        save_arrays(
            spark, f"{path}/network", weights=self.weights, **vars(self.lexicon)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MaskedModel:
        saved = load_arrays(spark, f"{path}/network")
        lexicon = Lexicon(
            pd.Index(saved["words"]),
            saved["counts"],
            int(saved["n_own_symbols"]),
            saved["class_totals"],
        )
        return cls(saved["weights"], lexicon, spark.read.parquet(f"{path}/counts"))


def fit_masked_model(
    docs: DataFrame,
    epochs: int = 1,
    seed: int = 0,
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> MaskedModel:
    """Count words across all rows, then train the network for `epochs` full passes over the deduplicated texts.

    Null and empty texts are ignored. A corpus with no tokens yields an untrained model that can still score documents.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word BIGINT, n BIGINT")
    word_counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    lexicon, n_tokens = _build_lexicon(word_counts, frequent_words)
    weights = WindowNetwork(lexicon.classes(), seed=seed).weights
    if n_tokens:
        with scratch_scope(docs.sparkSession):
            streams = _materialize_symbol_streams(texts, lexicon)
            n_shards = math.ceil(n_tokens / ROUNDS / shard_tokens)
            for step in range(epochs * ROUNDS):
                round_streams = streams.where(F.col("round") == step % ROUNDS)
                weights = _train_round(
                    round_streams, lexicon.classes(), weights, n_shards, step, seed
                )
    return MaskedModel(weights, lexicon, word_counts)


def score_documents(
    docs: DataFrame,
    model: MaskedModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `n_words`, `log_likelihood` (in nats) and pseudo-`perplexity` of each input row.

    Perplexity is normalised per word, so easily predicted punctuation worsens the score rather than improving it. It is
    null for texts with no words. Null or empty texts have a log-likelihood of 0. Out-of-vocabulary words get a smoothed
    count. Rows with null ids and duplicate rows are preserved. All other input columns are dropped, regardless of name.
    """
    lexicon = model.lexicon
    weights = model.weights
    classes = model.lexicon.classes()
    log_counts = np.append(np.log(lexicon.counts + _PSEUDO_COUNT), 0.0)
    log_totals = np.log(lexicon.class_totals)[classes]

    def score_block(texts: pa.Array) -> dict:
        tokens, word_hashes = _tokenize_and_hash(texts)
        stream, ranks = lexicon.stream(tokens, word_hashes)
        in_class_log_probs = log_counts[ranks] - log_totals[stream[stream > 0]]
        partial_log_probs = (
            WindowNetwork(classes, weights).log_probabilities(stream)
            + in_class_log_probs
        )
        rare_indices = np.flatnonzero(ranks < 0)
        return {
            "n_tokens": tokens.counts,
            "n_words": segment_sum(
                translate_bytes(tokens.data, WORDS)[tokens.starts], tokens.bounds
            ),
            "known": segment_sum(partial_log_probs, tokens.bounds, np.float64),
            "rare": to_list_array(
                word_hashes[rare_indices], np.searchsorted(rare_indices, tokens.bounds)
            ),
        }

    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = "n_tokens BIGINT, n_words BIGINT, known DOUBLE, rare ARRAY<BIGINT>"
    scored = with_block_columns(texts, score_block, schema, F.col("text")).drop("text")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_words = scored.select("row", F.explode("rare").alias("word")).join(
        model.counts, "word", "left"
    )
    rare_log_counts = rare_words.groupBy("row").agg(
        F.sum(F.log(F.nvl("n", F.lit(0)) + _PSEUDO_COUNT)).alias("rest")
    )
    log_likelihood = F.col("known") + F.nvl("rest", F.lit(0.0))
    return scored.join(rare_log_counts, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        "n_words",
        log_likelihood.alias("log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, F.col("n_words"))).alias("perplexity"),
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return a block's tokens and their hashes, whose low bits come from each token's first two and last two bytes."""
    tokens = Tokens(texts, WORDS_AND_PUNCTUATION)
    data = np.frombuffer(tokens.data, np.uint8)
    first = tokens.starts
    last = tokens.ends - 1

    def hash_byte_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (data[left].astype(np.uint64) << 8 | data[right]) * GOLDEN_RATIO_64 >> 59

    shapes = hash_byte_pair(first, np.minimum(first + 1, last)) << 5 | hash_byte_pair(
        np.maximum(last - 1, first), last
    )
    return tokens, (tokens.hashes() * _N_SHAPES + shapes).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashed_blocks = (
        _tokenize_and_hash(block)[1]
        for batch in batches
        for (block,) in iter_text_blocks(batch["text"])
    )
    while buffered_blocks := list(islice(hashed_blocks, _BLOCKS_PER_COUNT)):
        word_hashes, counts = np.unique(
            np.concatenate(buffered_blocks), return_counts=True
        )
        yield pa.record_batch({"word": word_hashes, "n": counts})


def _build_lexicon(word_counts: DataFrame, frequent_words: int) -> tuple[Lexicon, int]:
    """Build the lexicon and return it with the total token count of the corpus."""
    class_totals = np.full(_N_ENDINGS, _PSEUDO_COUNT)
    n_tokens = 0
    suffix_counts = word_counts.groupBy(F.pmod("word", F.lit(_N_ENDINGS))).agg(
        F.sum("n"), F.count("*")
    )
    for suffix_bucket, n, n_words in suffix_counts.collect():
        class_totals[suffix_bucket] += n + _PSEUDO_COUNT * n_words
        n_tokens += n

    top_words = word_counts.orderBy(F.desc("n"), "word").limit(_N_OWN_SYMBOLS)
    frequent_counts = (
        word_counts.where(F.col("n") >= n_tokens / frequent_words)
        .union(top_words)
        .distinct()
        .toArrow()
    )
    words, n = (
        column.to_numpy()
        for column in frequent_counts.sort_by(
            [("n", "descending"), ("word", "ascending")]
        )
    )
    top_totals = n[:_N_OWN_CLASSES] + _PSEUDO_COUNT
    class_totals -= np.bincount(
        words[:_N_OWN_CLASSES] % _N_ENDINGS, top_totals, _N_ENDINGS
    )
    return (
        Lexicon(
            pd.Index(words),
            n,
            min(len(words), _N_OWN_SYMBOLS),
            np.append(class_totals, top_totals),
        ),
        n_tokens,
    )


def _materialize_symbol_streams(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Materialise the deduplicated input `symbols` (two bytes per token) and their `hash`, partitioned by `round`."""

    def encode_block(block: pa.Array) -> dict:
        tokens, word_hashes = _tokenize_and_hash(block)
        stream, _ = lexicon.stream(tokens, word_hashes)
        return {
            "symbols": split_text_bytes(
                stream,
                2 * (tokens.bounds + CONTEXT_RADIUS * np.arange(len(tokens.bounds))),
            )
        }

    streams = (
        with_block_columns(texts, encode_block, "symbols BINARY", F.col("text"))
        .select("symbols")
        .distinct()
    )
    streams = streams.withColumn("hash", F.xxhash64("symbols")).withColumn(
        "round", F.pmod("hash", F.lit(ROUNDS))
    )
    path = new_scratch_path(texts.sparkSession, "streams")
    streams.write.partitionBy("round").parquet(path)
    return texts.sparkSession.read.schema(streams.schema).parquet(path)


def _train_round(
    streams: DataFrame,
    classes: np.ndarray,
    weights: np.ndarray,
    n_shards: int,
    step: int,
    seed: int,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        symbols, _ = concat_text_bytes(
            shard.sort_by("hash")["symbols"].combine_chunks()
        )
        stream = np.pad(np.frombuffer(symbols, np.uint16), (0, CONTEXT_RADIUS))
        network = WindowNetwork(classes, weights)
        network.train(
            stream,
            LEARNING_RATE / math.sqrt(step + 1),
            np.random.default_rng([seed, step]),
        )
        weight_delta = np.rint(
            (network.weights - weights) / (n_shards * _WEIGHT_UNIT)
        ).astype(np.int64)
        return pa.table({"place": np.arange(len(weights)), "change": weight_delta})

    shards = streams.withColumn(
        "shard", F.pmod(F.xxhash64("hash", F.lit(step)), F.lit(n_shards))
    ).groupBy("shard")
    shard_deltas = shards.applyInArrow(train_shard, "place BIGINT, change BIGINT")
    update = (
        shard_deltas.groupBy("place").agg(F.sum("change").alias("change")).toArrow()
    )
    return weights + np.bincount(
        update["place"].to_numpy(),
        update["change"].to_numpy() * _WEIGHT_UNIT,
        len(weights),
    )
