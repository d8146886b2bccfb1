"""Named entity recognition with an ONNX model. Requires ``onnxruntime`` and ``tokenizers`` on the executors.

A model is a directory in the standard layout of an exported token classifier: ``model.onnx``, which maps
``input_ids`` to per-token logits, ``tokenizer.json``, and a ``config.json`` whose ``id2label`` maps
class indices to BIO or BIOES tags.
"""

import json
from collections.abc import Sequence
from types import SimpleNamespace
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get_json_object,
    lit,
    pandas_udf,
    struct,
    to_json,
    when,
)

from trunkwatch.functions.entities import LABELS, entities_from_spans
from trunkwatch.functions.text import has_content
from trunkwatch.operators.models import HTTP_OK, RequestLimits
from trunkwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_MODEL_BYTES = 2**30

_MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
_SPANS_TYPE = "array<struct<start_pos: int, label: string, span_text: string>>"
_WINDOWS_PER_RUN = 32
_BAD_REQUEST = 400


class _TaggedWord(NamedTuple):
    """A tagged word. ``margin`` is its distance in tokens from the nearest edge of its window."""

    margin: int
    start: int
    end: int
    tag: str


def _spans(text: str, words: dict[int, _TaggedWord]) -> list[dict[str, Any]]:
    spans: list[list[Any]] = []
    open_label = None
    for _, word in sorted(words.items()):
        prefix, _, label = word.tag.partition("-")
        if label == open_label and prefix in ("I", "E"):
            spans[-1][1] = word.end
        elif label:
            spans.append([word.start, word.end, label])
        open_label = label if prefix in ("B", "I") else None
    return [
        {"start_pos": start, "label": label, "span_text": text[start:end]}
        for start, end, label in spans
    ]


class _WorkerModel:
    """The model instance for one Python worker. Single-threaded, because Spark already runs one task per core."""

    def __init__(self, files: dict[str, bytes], window_tokens: int) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            files["model.onnx"], options, ["CPUExecutionProvider"]
        )
        self._tags = {
            int(index): tag
            for index, tag in json.loads(files["config.json"])["id2label"].items()
        }
        self._tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(window_tokens, stride=window_tokens // 4)

    def tag(self, texts: Sequence[str]) -> list[list[dict[str, Any]]]:
        """Return the entity spans of each text. Where windows overlap, use the tag from the one with more context."""
        encodings = enumerate(map(self._tokenizer.encode, texts))
        windows = [
            (index, window)
            for index, first in encodings
            for window in (first, *first.overflowing)
            if len(window)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda indexed_window: len(indexed_window[1]))
        words: list[dict[int, _TaggedWord]] = [{} for _ in texts]
        for offset in range(0, len(windows), _WINDOWS_PER_RUN):
            indices, batch = zip(
                *windows[offset : offset + _WINDOWS_PER_RUN], strict=True
            )
            for index, window, tag_ids in zip(
                indices, batch, self._run(batch), strict=True
            ):
                for word_id, word in self._words(window, tag_ids).items():
                    words[index][word_id] = max(word, words[index].get(word_id, word))
        return list(map(_spans, texts, words))

    def _run(self, windows: Sequence[Any]) -> list[list[int]]:
        ids = np.zeros((len(windows), max(map(len, windows))), np.int64)
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)], mask[row, : len(window)] = window.ids, 1
        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._session.get_inputs()
        }
        return self._session.run(None, inputs)[0].argmax(axis=-1).tolist()

    def _words(self, window: Any, tag_ids: Sequence[int]) -> dict[int, _TaggedWord]:
        """Return the window's words keyed by word ID, each with the tag of its first token."""
        words: dict[int, _TaggedWord] = {}
        for token_index, (word_id, (start, end)) in enumerate(
            zip(window.word_ids, window.offsets, strict=True)
        ):
            margin = min(token_index, len(window) - 1 - token_index)
            if word_id in words:
                words[word_id] = words[word_id]._replace(
                    margin=min(margin, words[word_id].margin), end=end
                )
            elif word_id is not None:
                words[word_id] = _TaggedWord(
                    margin, start, end, self._tags[tag_ids[token_index]]
                )
        return words


def _read_model_files(spark: SparkSession, model_path: str) -> dict[str, bytes]:
    files_df = spark.read.format("binaryFile").load(
        [f"{model_path}/{name}" for name in _MODEL_FILES]
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0]
    if total_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"{model_path} has {total_bytes} bytes, too many to send to every executor"
        )
    return {
        name: bytes(content)
        for name, content in files_df.select("_metadata.file_name", "content").collect()
    }


class NeuralTagger:
    """An entity tagger broadcast to the executors. Implements ``Model`` as a replacement for the entity service.

    Texts longer than ``window_tokens`` are split into overlapping windows rather than truncated.
    """

    def __init__(
        self, spark: SparkSession, model_path: str, window_tokens: int = 256
    ) -> None:
        self._model = spark.sparkContext.broadcast(
            SimpleNamespace(files=_read_model_files(spark, model_path), network=None)
        )
        self._window_tokens = window_tokens

    def spans(self, text: Column) -> Column:
        """Return the ``start_pos``, ``label`` and ``span_text`` of each entity in the text, in order."""
        model = self._model
        window_tokens = self._window_tokens

        @pandas_udf(_SPANS_TYPE)
        def tag_udf(texts: pd.Series) -> pd.Series:
            # Workers cache broadcast values across tasks, so the model is initialized only once per worker.
            if model.value.network is None:
                model.value.network = _WorkerModel(model.value.files, window_tokens)
            return pd.Series(
                model.value.network.tag(texts.fillna("").tolist()), dtype=object
            )

        # Mark the UDF nondeterministic so the optimizer cannot duplicate it and repeat the inference.
        return tag_udf.asNondeterministic()(text)

    def ask(
        self, rows: DataFrame, row_id: str, request: Column, limits: RequestLimits
    ) -> DataFrame:
        """Add a ``reply`` in the service's format, rejecting blank texts. With no remote call, ``elapsed_ms`` is 0."""
        text = get_json_object(request, "$.text")
        entities_by_label = struct(
            *(
                entities_from_spans(col("_spans"), label).alias(label)
                for label in LABELS
            )
        )
        reply = struct(
            when(has_content(text), HTTP_OK).otherwise(_BAD_REQUEST).alias("status"),
            lit(0).cast("long").alias("elapsed_ms"),
            to_json(entities_by_label).alias("body"),
            lit(None).cast("string").alias("error_text"),
        )
        return (
            rows.withColumn("_spans", self.spans(text))
            .withColumn("reply", reply)
            .drop("_spans")
        )
