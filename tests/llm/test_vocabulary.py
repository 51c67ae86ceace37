"""Test that corpus encoding counts tokens and assigns symbol IDs in a single pass."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from effortmap.llm.likelihood import encode_corpus
from effortmap.llm.maxent import SYMBOL
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents


def test_counting_and_encoding_read_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def track_read(text):
        read_count.add(1)
        return text

    encode_corpus(
        documents(spark, ["a b", "b c", None]).withColumn(
            "text", F.udf(track_read)("text")
        )
    )
    assert read_count.value == 3


def test_symbols_are_ordered_by_frequency_then_token_across_blocks_and_shards(
    spark, as_if_large
):
    rng = random.Random(0)
    texts = [" ".join(f"W{rng.randrange(3000)}" for _ in range(30)) for _ in range(200)]
    texts += [f"often{-count % 7} " * count for count in (254, 255, 256, 600)]
    texts += [*EDGE_CASE_TEXTS, "only held out w1"]
    is_training = F.col("doc_id") < len(texts) - 1
    corpus = encode_corpus(documents(spark, texts), is_training, head_words=3)

    tokenized_docs = [[*(text or "").encode().lower().split(), b""] for text in texts]
    token_counts = Counter(token for tokens in tokenized_docs[:-1] for token in tokens)
    sorted_tokens = sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    symbols = {token: symbol for symbol, token in enumerate(sorted_tokens, 1)}
    vocabulary = [
        (symbols[token], token, token_counts[token]) for token in sorted_tokens
    ]
    assert collect_sorted_rows(corpus.counts, "symbol", "token", "count") == vocabulary
    actual = [
        np.frombuffer(encoded, SYMBOL).tolist()
        for encoded in collect_by_doc_id(corpus.texts.rows, "symbols")
    ]
    assert actual == [
        [symbols.get(token, 0) for token in tokens] for tokens in tokenized_docs
    ]
