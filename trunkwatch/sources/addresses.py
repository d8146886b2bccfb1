"""Parse source, sink and model address strings from the command line and configuration files.

Settings are given as a URL-style query string and map to the fields of the class being constructed.
"""

import os
from typing import Any
from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from trunkwatch.operators.models import HttpPost, LiveModel, Model, RecordedModel
from trunkwatch.operators.neural_tagger import NeuralTagger
from trunkwatch.sources.endpoints import ConsoleSink, Folder, Sink, Source
from trunkwatch.sources.exports import ExportFolder
from trunkwatch.sources.kafka import KafkaTopic

TOKEN_VARIABLE = "TRUNKWATCH_MODEL_TOKEN"
HEADER_VARIABLE = "TRUNKWATCH_MODEL_TOKEN_HEADER"

_NUMERIC_SETTINGS = ("max_per_batch", "window_tokens")


def _parse_address(address: str) -> tuple[str, dict[str, Any]]:
    location, _, query = address.partition("?")
    settings = parse_qsl(query, strict_parsing=True)
    return location, {
        name: int(value) if name in _NUMERIC_SETTINGS else value
        for name, value in settings
    }


def _build_kafka_topic(location: str, settings: dict[str, Any]) -> KafkaTopic:
    servers, _, topic = location.removeprefix("kafka://").partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://SERVERS/TOPIC, not {location!r}")
    topic_kwargs = {
        name: settings.pop(name)
        for name in ("start", "arrival", "max_per_batch")
        if name in settings
    }
    return KafkaTopic(servers, topic, **topic_kwargs, options=settings)


def parse_source(address: str) -> Source:
    """Parse a source: ``kafka://SERVERS/TOPIC?start=latest``, ``PATH?format=json`` or ``PATH?format=csv`` (note exports)."""
    location, settings = _parse_address(address)
    if location.startswith("kafka://"):
        return _build_kafka_topic(location, settings)
    file_format = settings.pop("format", "parquet")
    return (
        ExportFolder(location, **settings)
        if file_format == "csv"
        else Folder(location, file_format, **settings)
    )


def parse_sink(address: str) -> Sink:
    """Parse a sink: ``kafka://SERVERS/TOPIC``, ``PATH`` (table), ``PATH?format=text`` (messages) or ``console:LABEL``."""
    location, settings = _parse_address(address)
    if location.startswith("kafka://"):
        return _build_kafka_topic(location, settings)
    if location.startswith("console:"):
        return ConsoleSink(location.removeprefix("console:") or "value")
    return Folder(location, **settings)


def _get_auth_headers() -> dict[str, str]:
    """Return headers for the model token, if set: the raw token in the configured header, otherwise a bearer token."""
    token = os.environ.get(TOKEN_VARIABLE)
    header = os.environ.get(HEADER_VARIABLE)
    if not token:
        return {}
    return {header: token} if header else {"Authorization": f"Bearer {token}"}


def parse_model(spark: SparkSession, address: str) -> Model:
    """Parse a model: an HTTP endpoint, ``PATH?format=onnx`` (entity model) or ``PATH?key=record_id`` (recorded replies)."""
    if address.startswith(("http://", "https://")):
        return LiveModel(HttpPost(address, _get_auth_headers()))
    location, settings = _parse_address(address)
    file_format = settings.pop("format", "parquet")
    if file_format == "onnx":
        return NeuralTagger(spark, location, **settings)
    return RecordedModel(spark.read.format(file_format).load(location), **settings)
