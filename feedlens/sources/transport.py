"""Sending envelopes to a broker in bounded, single-topic requests, from inside tasks.

This module runs on the executors. It is shipped to the workers by value, so
executors need no copy of the package installed.

A transport is any picklable object with ``send(topic, messages)``, where
``messages`` is a list of ``{"data": <base64 str>, "attributes": {...}}``
dicts, the shape a publish request carries. ``FolderTransport`` is the
built-in one: it writes each request as one JSON file into a shared folder,
which is how a landing zone picks up published envelopes.

Spark may run a task twice. A transport that also has ``stage(attempt, topic,
messages)`` and ``deliver(attempt)`` holds requests back until the writer
knows which attempts count, so none is delivered twice.
"""

from __future__ import annotations

import base64
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from feedlens.sources.files import open_storage

# Default request bounds, in messages and in payload bytes.
MAX_MESSAGES_PER_REQUEST = 1000
MAX_BYTES_PER_REQUEST = 10_000_000


class FolderTransport:
    """Writes each request as ``<folder>/topic=<topic>/<unique id>.json``.

    Staged requests wait in ``<folder>/_staged/<attempt>``; those of attempts
    that failed stay there.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def _write(self, folder: str, topic: str, messages: list[dict]) -> None:
        storage, root = open_storage(self.folder)
        target = f"{root}{folder}/topic={topic}"
        storage.create_dir(target, recursive=True)
        with storage.open_output_stream(f"{target}/{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps({"topic": topic, "messages": messages}).encode())

    def send(self, topic: str, messages: list[dict]) -> None:
        self._write("", topic, messages)

    def stage(self, attempt: str, topic: str, messages: list[dict]) -> None:
        self._write(f"/_staged/{attempt}", topic, messages)

    def deliver(self, attempt: str) -> None:
        """Move an attempt's requests to where they are picked up; those moved before stay delivered."""
        storage, root = open_storage(self.folder)
        staged = f"{root}/_staged/{attempt}"
        for file in storage.get_file_info(fs.FileSelector(staged, recursive=True, allow_not_found=True)):
            if file.is_file:
                topic, name = file.path.rsplit("/", 2)[1:]
                storage.create_dir(f"{root}/{topic}", recursive=True)
                storage.move(file.path, f"{root}/{topic}/{name}")


class _Staged:
    """A transport whose requests wait under the name of one attempt."""

    def __init__(self, transport, attempt: str):
        self.transport, self.attempt = transport, attempt

    def send(self, topic: str, messages: list[dict]) -> None:
        self.transport.stage(self.attempt, topic, messages)


@dataclass
class Sent(WriterCommitMessage):
    """What one attempt of a task sent: per topic, the attempt and the counts."""

    rows: list[dict]


class RequestWriter(DataSourceArrowWriter):
    """Sends the envelopes of each task; on commit, lists what the attempts that count have sent."""

    def __init__(self, transport, max_messages: int, max_bytes: int, manifest: str):
        self.transport, self.max_messages, self.max_bytes, self.manifest = transport, max_messages, max_bytes, manifest

    def write(self, iterator: Iterator) -> Sent:
        attempt = uuid.uuid4().hex
        transport = _Staged(self.transport, attempt) if hasattr(self.transport, "stage") else self.transport
        frames = (batch.to_pandas() for batch in iterator)
        return Sent([{"attempt": attempt, **row} for sent in send_partition(frames, transport, self.max_messages, self.max_bytes)
                     for row in sent.to_dict("records")])

    def commit(self, messages: list[Sent | None]) -> None:
        storage, path = open_storage(self.manifest)
        storage.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with storage.open_output_stream(path) as out:
            for message in messages:
                for row in message.rows if message else []:
                    out.write(json.dumps(row).encode() + b"\n")

    def abort(self, messages: list[Sent | None]) -> None:
        """Staged requests stay undelivered."""


def request_sink(writer: RequestWriter) -> type[DataSource]:
    """A data source, for writing only, that hands its rows to ``writer``."""
    class RequestSink(DataSource):
        @classmethod
        def name(cls) -> str:
            return "feed_requests"

        def writer(self, schema, overwrite: bool) -> RequestWriter:
            return writer

    return RequestSink


class _TopicBuffer:
    def __init__(self):
        self.messages: list[dict] = []
        self.bytes = 0
        self.sent_messages = 0
        self.sent_bytes = 0
        self.requests = 0


def send_partition(batches: Iterator, transport, max_messages: int = MAX_MESSAGES_PER_REQUEST,
                   max_bytes: int = MAX_BYTES_PER_REQUEST) -> Iterator:
    """Send one partition's envelopes and yield what was sent per topic.

    ``batches`` are pandas DataFrames with ``topic``, ``data`` and
    ``attributes``. Messages are buffered per topic and a request goes out
    when adding the next message would pass either bound, so every request
    holds one topic and at least one message. Yields one pandas DataFrame of
    ``topic, messages, payload_bytes, requests``, or nothing for an empty partition.
    """
    import pandas as pd

    buffers: dict[str, _TopicBuffer] = {}

    def flush(topic: str, buf: _TopicBuffer) -> None:
        if buf.messages:
            transport.send(topic, buf.messages)
            buf.sent_messages += len(buf.messages)
            buf.sent_bytes += buf.bytes
            buf.requests += 1
            buf.messages, buf.bytes = [], 0

    for pdf in batches:
        for topic, data, attributes in zip(pdf["topic"], pdf["data"], pdf["attributes"]):
            payload = bytes(data)
            buf = buffers.setdefault(topic, _TopicBuffer())
            if buf.messages and (len(buf.messages) + 1 > max_messages or buf.bytes + len(payload) > max_bytes):
                flush(topic, buf)
            attrs = dict(attributes) if attributes is not None else None
            message = {"data": base64.b64encode(payload).decode("ascii")}
            if attrs is not None:
                message["attributes"] = attrs
            buf.messages.append(message)
            buf.bytes += len(payload)
    for topic, buf in buffers.items():
        flush(topic, buf)
    if not buffers:
        return
    yield pd.DataFrame(
        {
            "topic": list(buffers),
            "messages": [b.sent_messages for b in buffers.values()],
            "payload_bytes": [b.sent_bytes for b in buffers.values()],
            "requests": [b.requests for b in buffers.values()],
        },
        columns=["topic", "messages", "payload_bytes", "requests"],
    )
