"""Tests for ONNX token classification, using a tiny stub model that tags each token by table lookup."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import read_json_lines, collect_dicts, write_table
from trunkwatch.operators import neural_tagger
from trunkwatch.plans.inference.enrichment import enrich_note_folder
from trunkwatch.plans.learning.entities import apply_neural_model
from trunkwatch.sources.addresses import parse_model
from trunkwatch.sources.endpoints import Folder
from trunkwatch.sources.exports import ExportFolder
from trunkwatch.sources.tables import CARE_NOTES
from trunkwatch.streaming.job import Replay

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

TOKEN_TAGS = {
    "[UNK]": "O",
    "[CLS]": "B-ORG",
    "[SEP]": "B-ORG",
    "home": "B-SERVICE",
    "inter": "I-SERVICE",
    "##net": "O",
    "outage": "S-ISSUE",
}


def encode_protobuf(*fields):
    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


@pytest.fixture
def model_path(tmp_path):
    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    vocab_size, float32, int64 = len(TOKEN_TAGS), 1, 7
    weights = encode_protobuf(
        (1, vocab_size),
        (1, vocab_size),
        (2, float32),
        (8, b"table"),
        (9, np.eye(vocab_size, dtype="<f4").tobytes()),
    )
    gather_node = encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"logits"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", int64)), (
        12,
        encode_value_info(b"logits", float32),
    )
    graph = encode_protobuf((1, gather_node), (2, b"tagger"), (5, weights), *io_fields)
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    tokenizer = tokenizers.BertWordPieceTokenizer(
        {token: index for index, token in enumerate(TOKEN_TAGS)}
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(TOKEN_TAGS.values()))})
    )
    return str(tmp_path)


def test_finds_entities_across_token_windows_in_long_text(spark, model_path):
    sentence = "😀 Home  Internet is out, "
    df = spark.createDataFrame([(sentence * 500,)], "text string")
    tagger = parse_model(spark, f"{model_path}?format=onnx&window_tokens=16")
    [row] = collect_dicts(df.withColumn("spans", tagger.spans(col("text"))))
    assert row["spans"] == [
        {
            "start_pos": index * len(sentence) + 2,
            "label": "SERVICE",
            "span_text": "Home  Internet",
        }
        for index in range(500)
    ]


def test_outputs_entity_lists_for_each_non_blank_note(spark, model_path, tmp_path):
    texts = [None, " \n", "\x00", "outage outage on home internet and internet"]
    notes_dir = write_table(
        tmp_path,
        CARE_NOTES,
        [{"note_id": n, "note_text": text} for n, text in enumerate(texts)],
    )
    output = Folder(str(tmp_path / "responses"), "text")
    assert apply_neural_model(
        spark, CARE_NOTES.folder(notes_dir), model_path, output
    ) == {"notes": 2}
    actual = sorted(
        (response["SERVICE"], response["ISSUE"], response["ORG"])
        for response in read_json_lines(output.path)
    )
    assert actual == [([], [], []), (["home internet", "internet"], ["outage"], [])]


def test_neural_tagger_can_replace_remote_service_in_streaming_job(
    spark, model_path, tmp_path
):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "notes.csv").write_text(
        "1,TECHNICAL,Outage again\n2,SALES, \n"
    )
    exports = ExportFolder(str(tmp_path / "exports"))
    output = Folder(str(tmp_path / "results"), "text")
    report = enrich_note_folder(
        Replay(spark), exports, neural_tagger.NeuralTagger(spark, model_path), output
    )
    assert report == {"notes": 2, "fallbacks": 1}
    assert {
        result["can"]: result["ISSUE"] for result in read_json_lines(output.path)
    } == {"1": ["Outage"], "2": []}


def test_rejects_model_exceeding_size_limit(spark, model_path, monkeypatch):
    monkeypatch.setattr(neural_tagger, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too many"):
        neural_tagger.NeuralTagger(spark, model_path)
