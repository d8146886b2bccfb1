import copy
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.samples import collect_sorted, prose, create_texts_df
from trunkwatch.llm import queries
from trunkwatch.llm.lm_scoring import score_texts


def tokenize(text):
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield len(token_counts), sum(
            count > 0 for count in token_counts
        ), counts.total(), pytest.approx(score)


class ReferenceContextTree:
    """Reference implementation of context-tree weighting (CTW) that processes one bit at a time."""

    def __init__(self, depth):
        self.depth, self.counts = depth, Counter()
        self.own = defaultdict(float)
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)

    def bits(self, text):
        data = b"\xfe" * self.depth + b" ".join(tokenize(text)) + b"\xff"
        for position in range(self.depth, len(data)):
            bits = f"{data[position]:08b}"
            yield from (
                (
                    data[position - self.depth : position],
                    bits[:bit_index],
                    bits[bit_index],
                )
                for bit_index in range(8)
            )

    def learn(self, context, bit_prefix, bit):
        """Update the nodes from leaf to root and return the bit's log10 probability before the update."""
        delta = 0.0
        for node in ((context[start:], bit_prefix) for start in range(self.depth + 1)):
            node_count = self.counts[node, "0"] + self.counts[node, "1"]
            self.own[node] += math.log10(
                (self.counts[node, bit] + 0.5) / (node_count + 1)
            )
            self.counts[node, bit] += 1
            self.children[node] += delta
            mixture = math.log10((10 ** self.own[node] + 10 ** self.children[node]) / 2)
            delta = (self.own[node] if node[0] == context else mixture) - self.weighted[
                node
            ]
            self.weighted[node] += delta
        return delta

    def score(self, text):
        def copy_tree():
            clone = copy.copy(self)
            vars(clone).update(
                {name: copy.copy(value) for name, value in vars(self).items()}
            )
            return clone

        return sum(copy_tree().learn(*bit) for bit in self.bits(text))


@pytest.mark.parametrize(("depth", "head"), [(2, 10**6), (4, 12), (6, 0)])
def test_scores_match_sequential_reference_for_any_head_size(spark, depth, head):
    training_texts = [prose(1, 12), prose(2, 12), prose(2, 12), None, "The\tÉté  the\n"]
    texts = [*training_texts, "", " \n", prose(3, 6), "unseen 😀 THE"]
    tree = ReferenceContextTree(depth)
    for text in training_texts:
        for bit in tree.bits(text):
            tree.learn(*bit)
    is_train = when(col("doc_id") < len(training_texts), True)
    rows = collect_sorted(
        score_texts(
            create_texts_df(spark, texts),
            is_train,
            depth=depth,
            head_words=head,
            head_grams=head,
        )
    )
    assert [row[1:5] for row in rows] == list(unigram_scores(training_texts, texts))
    assert [row.score for row in rows] == pytest.approx(
        [tree.score(text) for text in texts]
    )


def test_held_out_sample_documents_have_low_bits_per_byte(spark, sample_dir):
    documents = collect_sorted(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    training_texts = [
        row.text for row in documents if zlib.crc32(b"%d" % row.doc_id) % 5 != 1
    ]
    rows = collect_sorted(queries.document_likelihoods(spark, sample_dir))
    assert [row[2:6] for row in rows] == list(
        unigram_scores(training_texts, [row.text for row in documents])
    )
    held_out_bpb = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert (
        len(held_out_bpb) == len(documents) - len(training_texts)
        and held_out_bpb[len(held_out_bpb) // 2] < 2.5
    )


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    row = (None, "x" * 2_000_000, "old", 5)
    df = spark.createDataFrame(
        [row, row], "doc_id long, text string, score string, number int"
    )
    first, second = score_texts(df, lit(False)).collect()
    assert first == second and (
        first.number,
        first.n_tokens,
        first.n_known,
        first.train_tokens,
    ) == (5, 2, 0, 0)
    assert (first.bits_per_byte, first.score) == pytest.approx(
        (8, -2_000_001 * math.log10(256))
    )


def test_empty_input_returns_no_rows(spark):
    assert score_texts(spark.createDataFrame([], "text string"), lit(True)).count() == 0
