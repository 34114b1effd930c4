"""Case-insensitive literal substring matching of many phrases against many texts.

The phrases are broadcast as an Aho-Corasick automaton, which scans each text once regardless of the phrase count. A
list too large for one automaton is sharded, with one scan of the texts per shard. Both sides are always lowercased in
Spark, since Python may use a different Unicode version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.scratch import materialize

# The automaton takes about 40 bytes per character.
MAX_BROADCAST_CHARS = 4_000_000


def find_phrases(
    texts: DataFrame,
    keys: Sequence[str],
    phrases: DataFrame,
    max_broadcast_chars: int = MAX_BROADCAST_CHARS,
) -> DataFrame:
    """Return one row of `keys` and `phrase` for each phrase found in a row's `text`.

    Empty phrases and null texts never match.
    """
    texts = texts.select(*keys, F.lower("text").alias("text"))
    phrases = phrases.select("phrase", F.lower("phrase").alias("needle")).filter(
        "phrase <> ''"
    )
    n_shards = (
        phrases.agg(F.sum(F.length("phrase"))).first()[0] or 0
    ) // max_broadcast_chars + 1
    if n_shards == 1:
        return _match_phrases(texts, _broadcast_automaton(phrases))

    texts, shard_matches = materialize(texts), []
    for shard in range(n_shards):
        automaton = _broadcast_automaton(
            phrases.filter(F.pmod(F.xxhash64("phrase"), F.lit(n_shards)) == shard)
        )
        shard_matches.append(materialize(_match_phrases(texts, automaton)))
        automaton.destroy()
    return reduce(DataFrame.union, shard_matches)


def _broadcast_automaton(phrases: DataFrame) -> Broadcast:
    automaton = ahocorasick.Automaton()
    for phrase, needle in set(zip(*phrases.toArrow().to_pydict().values())):
        automaton.add_word(needle, (*automaton.get(needle, ()), phrase))
    automaton.make_automaton()
    return phrases.sparkSession.sparkContext.broadcast(automaton)


def _match_phrases(texts: DataFrame, automaton: Broadcast) -> DataFrame:
    def match_text(text: str | None) -> list[str]:
        matches = automaton.value.iter(text) if text and len(automaton.value) else ()
        return sorted(
            {phrase for _, case_variants in matches for phrase in case_variants}
        )

    @F.arrow_udf("array<string>")
    def match_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [match_text(text) for text in batch.to_pylist()], pa.list_(pa.string())
        )

    return texts.withColumn("phrase", F.explode(match_batch("text"))).drop("text")
