"""Find secrets in texts: by their form, and by how little the surroundings explain them.

Three patterns find assigned passwords and tokens, access keys and long hex strings. Beyond these,
every long string in a sensitive context is measured by its novelty: the bytes it adds when the text
around it is compressed with zstandard, primed with a dictionary of common identifiers. Names,
paths and repeated words add little; a random key can't be compressed and is reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds by form, in order, each with the group that counts and its least length.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
NOVEL = "novel"
#: Compressed bytes for each character from which a string without digits counts as random.
LETTERS_RATIO = 0.75
_ORDER = {kind: i for i, kind in enumerate([*(p[0] for p in PATTERNS), NOVEL])}

#: A string of 16 or more key characters, with the padding of base64.
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: A sensitive word in any case, at most REACH characters before the end and on the same line.
REACH = 40
SENSITIVE = re.compile(
    r"(?:auth|bearer|cred|private|pwd|passphrase|signature|key|token|secret|passw)[^\n]{0,%d}\Z" % REACH, re.I | re.A
)

#: Common identifiers and words of code and configuration, which prime the compressor.
IDENTIFIERS = """
abstract access account address algorithm alias append application argument array assert async attribute author
authorization backend base64 boolean branch buffer build bytes cache callback channel character checksum class client
cluster column command comment commit component config configuration connection constant container content context
controller cookie copyright counter create credentials currency current database dataset datetime debug decode default
define delete dependency description destination development directory disabled display document domain download
element email enabled encode encoding encryption endpoint engine entity environment error event example exception
execute export expression extension factory false field filename filter folder format framework function generate
global group handler header height hostname identifier image implement import index information initialize input
insert instance integer interface internal iterator javascript keyword label language length library license limit
listener local location logger login manager mapping master maximum memory message metadata method minimum model
module namespace network notification number object offset operation option origin output override package parameter
parent parser password pattern payload permission platform plugin pointer policy position prefix primary private
process production profile program project property protected protocol provider proxy public query queue random
readme receive record reference region register release remote repository request require resource response result
return router runtime schedule schema scope script search secret section secure select sequence server service
session settings signature source standard static status storage string structure style submit subscription success
summary support system table target template terminal thread timeout timestamp title token transaction transform
true type undefined unique update upload username utility validate value variable vector version virtual visible
warning website width window workspace wrapper
add and check find for from get has is key list load make new open parse read run save set start stop to user with write
"""


class Novelty:
    """Measures what a string adds to the compressed form of the text before it."""

    def __init__(self, dictionary: str = IDENTIFIERS) -> None:
        import zstandard

        primed = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)

    def added_bytes(self, around: str, candidate: str) -> int:
        """Compressed bytes of surroundings and candidate, less those of the surroundings."""
        known = around.encode("utf-8", "replace")
        size = len(self.compressor.compress(known + candidate.encode()))
        return size - len(self.compressor.compress(known))


def spans_by_form(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the patterns, in order."""
    found = [
        (*m.span(), kind)
        for kind, pattern, group, least in PATTERNS
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return sorted(found, key=lambda s: (s[0], _ORDER[s[2]]))


def _spelled(candidate: str) -> str:
    """A string of letters as lower-case words, as the dictionary has them; one with digits as it is."""
    if re.search("[0-9]", candidate):
        return candidate
    return " ".join(re.findall("[A-Z]?[a-z]+|[A-Z]+", candidate)).lower()


def novel_spans(
    text: str, novelty: Novelty, known: list[tuple[int, int, str]], least_ratio: float = 0.62, around: int = 400
) -> list[tuple[int, int, str]]:
    """Incompressible strings in sensitive contexts that no known span overlaps.

    A string counts if it adds ``least_ratio`` bytes per character (``LETTERS_RATIO`` without digits) to the ``around``
    characters on both sides. Among other keys, random letters and digits add 0.64, and base64 0.75. ``known`` is
    sorted by start.
    """
    found = []
    passed = 0  # known spans that end before the string
    last = -REACH - 1  # end of the last long string in reach of a sensitive word; the next one may be the key
    for m in LONG.finditer(text):
        start, end = m.span()
        candidate = m[0]
        follows = start - last <= REACH and "\n" not in text[last:start]
        if not follows and not SENSITIVE.search(text, max(0, start - REACH - len("passphrase")), start):
            continue
        last = end
        while passed < len(known) and known[passed][1] <= start:
            passed += 1
        if any(start < b for _, b, _ in takewhile(lambda span: span[0] < end, islice(known, passed, None))):
            continue
        # further copies would explain the string, so they are blanked out
        reach, blank = around + len(candidate), " " * len(candidate)
        before = text[max(0, start - reach) : start].replace(candidate, blank)[-around:]
        after = text[end : end + reach].replace(candidate, blank)[:around]
        # short surroundings are filled up with identifiers, so that a letter costs the same in every text
        near = (IDENTIFIERS + before + after)[-2 * around :]
        least = least_ratio if re.search("[0-9]", candidate) else LETTERS_RATIO
        if novelty.added_bytes(near, _spelled(candidate)) >= least * len(candidate):
            found.append((start, end, NOVEL))
    return found


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = spans_by_form(text)
                spans = sorted(base + novel_spans(text, novelty, base), key=lambda s: (s[0], _ORDER[s[2]]))
                counts = [sum(kind == p[0] for _, _, kind in base) for p in PATTERNS]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            types = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    return scan


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of each document, one row per input row.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256`` (a hash of the
    spans found by form) and ``spans``: all spans as ``kind:start:end``, comma-joined, in code points. NULL and
    empty texts have no spans. Texts are read whole; rows are independent, so nothing is shuffled.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_scan(), schema)
