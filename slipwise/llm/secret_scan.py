"""Secret scan: known formats plus strings that surrounding code cannot explain.

Three formats are matched directly: assignments to password-like names, access
key ids and long hexadecimal strings.  Every other long token that stands near
a sensitive word is a candidate.  Its *novelty* is the number of bytes it adds
when zstandard compresses it after its surroundings, primed with a dictionary
of common identifiers and parts of long words.  Names, paths and repeated values compress well; random
keys do not, and are reported as kind ``novel``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwise.llm.text import chunks, id_and_text, release_memory

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
TOKEN = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(rb"key|auth|bearer|credential|private|secret|token|passw|passwd|pwd|signature", re.IGNORECASE)

# Words that identifiers in source code and configuration files are made of.
IDENTIFIERS = (
    "access account address admin api app application array async auth authorization await aws azure base bearer "
    "bool boolean bucket build byte cache callback catch certificate char class client cloud code commit config "
    "connection const container content context cookie count create credential database date debug decode default "
    "delete description device digest directory document domain double download else email enable encode encrypt "
    "endpoint entity environment error event exception export extends false field file final float folder format "
    "function gateway get git github global google group handler hash header host http https identifier image import "
    "index init input instance int integer interface internal item java javascript json key label length level "
    "library link list load local localhost log login long manager map master message method model module name "
    "namespace network new node none null number object option order output package parameter parent parse password "
    "path payload permission platform port private process production project property protected provider proxy "
    "public python query queue read region register release remote render repository request resource response "
    "result return role root route sample schema script secret section security select self send server service "
    "session set setting signature size source ssh staging start state static status storage store stream string "
    "struct switch system table tag target task template test text thread throw time timestamp title token true try "
    "type undefined update upload uri url user username utils uuid valid value var variable vector version view void "
    "web while window worker write xml yaml"
)

# Parts that long words of English, German, French and Spanish prose are made of.
WORD_PARTS = (
    "abteilung administr ambassador anthropo approximat archaeolog arbeit architectur associat astronom atmospher "
    "ausbildung bearbeitung bedeutung begrenzung behandlung beziehung bundes character characteris chemical "
    "circumstan classific collaborat commission communicat communications company comprehens congratul consequen "
    "conservat considera constituc constitution construct contemporar continent contra convenient correspond "
    "counter cultural decentral democrat demonstrat determination development dimension disadvantage disciplin "
    "discriminat distribut economic electromagnetic electronic embarrass encyclop engineering entertainment "
    "enthusias entwicklung environment established european exception experiment extraordinar fundamental "
    "geograph generation geschwindigkeit gesellschaft gouvernement governmental heit hyper identific illustration "
    "immediate implement importance impossible incontestable indepen industrial information infrastructure "
    "institution instrument intellectual inter international interpret introduc investigat keit knowledge "
    "kommunikation landschaft leadership legislation lichkeit lichen maintenance making management manufactur "
    "mathematic measurement mente metropolitan minister multi municipal national natural necessar negotiat "
    "neighbourhoods notwendig occasional operation opportunit organis organizat parliament participat particular "
    "performance permanent personal pharmaceutic philosoph photograph political population possibilit practical "
    "preparation present president production professionnel programme pronunciation proportion psycholog public "
    "qualific question recognition recommendation reconstruct regierung relationship religious representa "
    "republic requirement responsabilidades responsibilities revolution satisfaction schaftlich scientific "
    "significant simultaneous social specific standing statistic straightforward structur successful sympath "
    "technic tele territor theoretic through together tradition transform transport understanding unfortunate "
    "universit unter veranstaltung verantwort versicherung verwaltung western wissenschaft without world zusammen"
)

SPAN = "array<struct<kind:string,start:long,end:long,novelty:double>>"


class Novelty:
    """Bytes that a string adds to the compressed text around it."""

    def __init__(self, known: str = f"{WORD_PARTS} {IDENTIFIERS}", around: int = 1024):
        primed = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(
            level=9, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        self.around = around

    def __call__(self, text: bytes, start: int, end: int) -> int:
        context = text[max(0, start - self.around) : start] + text[end : end + self.around]
        with_it = len(self.compressor.compress(context + text[start:end]))
        return with_it - len(self.compressor.compress(context))


def find_spans(text: bytes, novelty: Novelty, per_byte: float, reach: int) -> list[tuple[str, int, int, float | None]]:
    """Spans in byte offsets, by start and then kind."""
    found: list[tuple[int, int, int, float | None]] = []
    if b"=" in text or b":" in text:
        found += [(m.start(), 0, m.end(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    known = [(start, end) for start, _, end, _ in found]
    for m in TOKEN.finditer(text):
        start, end = m.span()
        if not SENSITIVE.search(text, max(0, start - reach), start):
            continue
        if any(a < end and start < b for a, b in known):
            continue
        added = novelty(text, start, end)
        if added >= per_byte * (end - start):
            found.append((start, 3, end, float(added)))
    found.sort(key=lambda span: span[:2])
    return [(KINDS[kind], start, end, added) for start, kind, end, added in found]


def in_characters(text: bytes, spans: list[tuple[str, int, int, float | None]]) -> list[dict]:
    """The same spans with offsets in code points."""
    out, at, characters = [], 0, 0
    for kind, start, end, added in spans:
        characters += len(text[at:start].decode("utf-8", "replace"))
        at = start
        out.append({"kind": kind, "start": characters, "end": characters + end - start, "novelty": added})
    return out


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    per_byte: float = 0.7,
    reach: int = 48,
) -> DataFrame:
    """Secrets in every whole text: ``doc_id`` and ``spans``, in the order of ``docs``' rows.

    A span has its kind, its start and exclusive end in code points, and for the
    kind ``novel`` the compressed bytes it adds.  Tokens of 16 or more characters
    with a sensitive word at most ``reach`` characters before them are candidates;
    those that add ``per_byte`` bytes or more for each of their own are reported
    unless they overlap a known format.  Null and empty texts have no
    spans; repeated rows and null ids each keep their own row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for ids, texts in chunks(batches):
            spans = [in_characters(text, find_spans(text, novelty, per_byte, reach)) for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, SPAN_TYPE)], ["doc_id", "spans"])

    return id_and_text(docs, id_column, text_column).mapInArrow(scan, f"doc_id long, spans {SPAN}")


SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())])
)


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]", per_byte: float = 0.7, reach: int = 48) -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``; all columns and rows stay.

    Overlapping spans become one mark.  A null text stays null.
    """
    replacement = mark.encode()
    names = docs.columns
    at = names.index(text_column)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in (whole.slice(row, 256) for whole in batches for row in range(0, whole.num_rows, 256)):
            texts = []
            for value in batch.column(at):
                text = value.as_py()
                if text is not None:
                    raw, out, done = text.encode(), [], 0
                    for _, start, end, _ in find_spans(raw, novelty, per_byte, reach):
                        if start >= done:
                            out += [raw[done:start], replacement]
                        done = max(done, end)
                    text = b"".join([*out, raw[done:]]).decode() if done else text
                texts.append(text)
            columns = [pa.array(texts, batch.schema.field(at).type) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)
        release_memory()

    return docs.mapInArrow(redact, docs.schema)
