"""Sentence-feed batch jobs: the words of each event and their normalized counts.

The feed may deliver an event more than once; copies share an ``event_id``
and are identical, so every job keeps one row per ``event_id``. The batch
counts are the answers the streaming counters converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import SENTENCE_WORD_PATTERN
from sparktally.operators import text
from sparktally.sources import side_lists, tables


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (redelivered copies dropped)."""
    return events.dropDuplicates(["event_id"])


def sentence_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every distinct sentence, case kept, with their position."""
    events = distinct_events(tables.sentence_events(spark, folder).select("event_id", "sentence"))
    return text.split_sentences(events, "event_id")


def normalized_sentence_words(words: DataFrame, stop: DataFrame) -> DataFrame:
    """Lower-case sentence words and drop stop words."""
    lowered = words.withColumn("word", F.lower(F.col("word")))
    return text.drop_stopwords(lowered, stop)


def sentence_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every lower-cased, non-stop sentence word."""
    stop = side_lists.stop_words(tables.side_lists(spark, folder))
    return text.count_words(normalized_sentence_words(sentence_tokens(spark, folder), stop))


_SQL_SENTENCES = rf"""
ev AS (SELECT DISTINCT ON (event_id) event_id, sentence FROM sentence_events),
toks AS (
  SELECT event_id, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS tok_pos
  FROM (SELECT event_id, regexp_extract_all(sentence, '{SENTENCE_WORD_PATTERN}') AS w
        FROM ev WHERE sentence IS NOT NULL)),
stop AS (
  SELECT DISTINCT lower(replace(regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                'İ', 'i' || chr(775))) AS word
  FROM side_lists WHERE list_name = 'stopwords'),
kept AS (
  SELECT event_id, lower(replace(word, 'İ', 'i' || chr(775))) AS word FROM toks
  WHERE lower(replace(word, 'İ', 'i' || chr(775))) NOT IN (SELECT word FROM stop WHERE word <> ''))
"""

SENTENCE_TOKENS_SQL = "WITH" + _SQL_SENTENCES + "SELECT event_id, tok_pos::INT AS tok_pos, word FROM toks"
SENTENCE_WORD_COUNTS_SQL = "WITH" + _SQL_SENTENCES + "SELECT word, count(*)::BIGINT AS cnt FROM kept GROUP BY word"
