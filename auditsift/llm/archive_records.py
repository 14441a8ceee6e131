"""Reading the records of ARC and WARC files as streams, so that no record has to fit in memory."""

import gzip
import io
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from hashlib import sha256
from typing import NamedTuple

from auditsift.task_files import resolve_filesystem

# The header line of a record in each version of ARC. Crawlers left blanks in URLs and content types.
_ARC_START = r"(?P<url>\S.*?) (?P<address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_ARC_HEADERS = {
    1: re.compile(rf"{_ARC_START} (?P<length>\d{{1,18}})"),
    2: re.compile(
        rf"{_ARC_START} (?P<status>\S+) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{{1,18}})"
    ),
}
_HTTP_HEAD = re.compile(rb"HTTP/.*?\n\r?\n", re.DOTALL)
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_BYTES = 1 << 20


class Block(NamedTuple):
    """A record's content: the head of an HTTP response if it is one, and after that the payload."""

    length: int
    digest: str
    http_head: str
    payload_digest: str


class Archive:
    """A plain or gzip file of records. Damage ends it early, and is counted in ``faults``."""

    def __init__(self, stream: io.BufferedIOBase) -> None:
        self._stream = stream
        self._broken = False
        self.faults = 0

    def arc_records(self) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
        """The header fields and the block of each record, the version block included.

        A run of lines that are no header is one fault, and reading goes on at the next header.
        """
        version, lost = 1, False
        for line in filter(None, self._lines()):
            if line.startswith("filedesc:"):
                version = 2 if _ARC_HEADERS[2].fullmatch(line) else 1
            header = _ARC_HEADERS[version].fullmatch(line)
            self.faults += not header and not lost
            lost = not header
            if header:
                yield from self._record(header.groupdict(), int(header["length"]))

    def warc_records(self) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
        """The header fields, by their names in lower case, and the block of each record."""
        lines = self._lines()
        for line in lines:
            if line.startswith("WARC/"):
                named = (
                    field.partition(":") for field in iter(lambda: next(lines, ""), "")
                )
                fields = {name.lower(): value.strip() for name, _, value in named}
                length = fields.get("content-length", "")
                yield from self._record(
                    fields, int(length) if length.isdecimal() else 0
                )

    def _record(
        self, fields: dict[str, str], length: int
    ) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
        def pieces(left: int) -> Iterator[bytes]:
            while left and (
                piece := self._attempt(self._stream.read, min(left, _CHUNK_BYTES))
            ):
                left -= len(piece)
                yield piece

        block = pieces(length)
        yield fields, block
        deque(block, maxlen=0)

    def _lines(self) -> Iterator[str]:
        while line := self._attempt(self._stream.readline, 16 * _CHUNK_BYTES):
            yield line.rstrip(b"\r\n").decode(errors="backslashreplace")

    def _attempt(self, read: Callable[[int], bytes], limit: int) -> bytes:
        try:
            return b"" if self._broken else read(limit)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self._broken, self.faults = True, self.faults + 1
            return b""


@contextmanager
def open_archive(location: str) -> Iterator[Archive]:
    """Open a file from inside a task. Its first bytes tell whether it is compressed."""
    filesystem, path = resolve_filesystem(location)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), _CHUNK_BYTES
    ) as stream:
        yield Archive(
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def measure_block(pieces: Iterable[bytes]) -> Block:
    """Read a block to its end, for its length and its SHA-256 digests."""
    whole = sha256()
    payload = sha256()
    head = b""
    length = 0
    for piece in pieces:
        found = None if length else _HTTP_HEAD.match(piece)
        head = found[0] if found else head
        whole.update(piece)
        payload.update(piece[found.end() :] if found else piece)
        length += len(piece)
    return Block(length, whole.hexdigest(), head.decode("latin-1"), payload.hexdigest())


def gzip_member(pieces: Iterable[bytes], level: int) -> Iterator[bytes]:
    """One record as a gzip member of its own, so that a reader can start at any record."""
    compressor = zlib.compressobj(level, wbits=31)
    yield from filter(None, map(compressor.compress, pieces))
    yield compressor.flush()
