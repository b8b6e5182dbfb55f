"""Find secrets in texts: by the form of known kinds, and by how badly a string compresses into tokens.

Three kinds have a known form: values assigned to names such as ``password``, access keys, and long hexadecimal
strings.  Everything else is found by the token-efficiency test: a tokenizer's vocabulary covers ordinary
words, names and paths with few tokens, while a random string breaks into pieces of one or two
characters.  Strings of at least ``RANDOM_LENGTH`` characters with a letter are tested, apart from digests and
identifiers, which look random but are public.  If a string passes as a whole, its parts between ``=`` and ``/``
are tested, so that a long name or path doesn't hide the secret that is joined to it.

Defined cases: a NULL text has no secrets; spans of different known kinds may overlap; a string that
overlaps a span of a known kind isn't reported again; repeated rows are treated alike; an empty table gives an
empty result.  All columns pass through, whatever their names.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.tables import read_table
from emporium.llm.words import in_small_blocks

#: Kind, pattern, the group that holds the secret, and its least length.
KNOWN_FORMS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = [kind for kind, *_ in KNOWN_FORMS]

RANDOM_LENGTH = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{RANDOM_LENGTH},}}")
LETTERS = re.compile(r"[A-Za-z]+")
DIGIT = re.compile(r"[0-9]")
PART = re.compile(r"[^=/]+")
#: Digests of the usual lengths (MD5, SHA-1, SHA-2) and universally unique identifiers.
PUBLIC = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})"
)
#: Random letters and digits come to about 1.6 characters a token, words and names to 3 and more.
CHARS_PER_TOKEN = 2.2
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret of a known form, by start and then kind."""
    found = [
        (match.start(), match.end(), order)
        for order, (_, pattern, group, least) in enumerate(KNOWN_FORMS)
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    return [(start, end, KINDS[order]) for start, end, order in sorted(found, key=lambda s: (s[0], s[2]))]


def _is_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether ``string`` needs a token for every few characters."""
    if not LETTERS.search(string) or PUBLIC.fullmatch(string):
        return False
    length, tokens = len(string), len(encoding.encode_ordinary(string))
    if length >= CHARS_PER_TOKEN * tokens or DIGIT.search(string):
        return length < CHARS_PER_TOKEN * tokens
    # Short words joined by hyphens take many tokens as well, but each word is a single one.
    broken = [(len(word), n) for word in LETTERS.findall(string) if (n := len(encoding.encode_ordinary(word))) > 1]
    letters = sum(n for n, _ in broken)
    return 2 * letters >= length and letters < CHARS_PER_TOKEN * sum(n for _, n in broken)


def random_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """Random strings: whole ones, or else runs of random parts."""
    found = []
    for match in CANDIDATE.finditer(text):
        if _is_random(match[0], encoding):
            found.append(match.span())
            continue
        runs = []
        joined = False
        for part in PART.finditer(text, *match.span()):
            random = _is_random(part[0], encoding)
            if random and joined:
                runs[-1] = (runs[-1][0], part.end())
            elif random:
                runs.append(part.span())
            joined = random
        found += [(start, end) for start, end in runs if end - start >= RANDOM_LENGTH]
    return [(start, end, "random") for start, end in found]


def secret_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """All secrets by start; both kinds of spans come in order, so one walk finds the random ones that overlap no known one."""
    known, new = known_spans(text), []
    passed, reach = 0, 0
    for span in random_spans(text, encoding):
        while passed < len(known) and known[passed][0] < span[1]:
            reach = max(reach, known[passed][1])
            passed += 1
        if reach <= span[0]:
            new.append(span)
    return sorted(known + new, key=lambda s: (s[0], [*KINDS, "random"].index(s[2])))


def find_secrets(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """``docs`` as the column ``row``, with secrets: kind, start and end (in characters) of each.

    ``ranks_file`` is a tiktoken vocabulary; it is read here and sent to the tasks.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for block in in_small_blocks(batches, "text"):
            found = [
                [{"kind": kind, "start": start, "end": end} for start, end, kind in secret_spans(text or "", encoding)]
                for text in block.column("text").to_pylist()
            ]
            kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(found, kind)], ["row", "secrets"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    schema = rows.select("row", F.expr("cast(null as array<struct<kind:string,start:long,end:long>>) as secrets")).schema
    return rows.mapInArrow(scan, schema)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, counted and listed."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), file)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = listed(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select(
        "row.doc_id", *map(count, KINDS), F.sha2(known.cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
