"""Helpers for building and checking small synthetic corpora."""

import random
from collections import defaultdict

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables used to generate words in two synthetic languages.
SYLLABLES = {
    "aa": "th he in er an re on at ing tion st nd".split(),
    "bb": "sch ung keit ge ver ä ü pf tz lich ein er".split(),
}


def prose(seed, words=80, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def edit_words(text, *positions, mark="x"):
    """Return the text with ``mark`` appended to the words at the given positions."""
    return " ".join(
        word + mark * (position in positions)
        for position, word in enumerate(text.split())
    )


def create_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def get_component_labels(num_nodes, edges):
    """Return the smallest node id in each node's connected component."""
    neighbours, labels = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in range(num_nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return [labels[node] for node in range(num_nodes)]
