"""Small input tables covering edge cases. All text, including corrupt text, is synthetic."""

import random
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from corpus_stats.schemas import INPUT_TABLES
from tests.helpers import make_arrow_table

NAN, INF = float("nan"), float("inf")
MAX_LONG = 2**63 - 1
MONDAY = datetime(2024, 3, 4, tzinfo=UTC)


def timestamp_at(hours: float, microseconds: int = 0) -> datetime:
    """Return the UTC timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(hours=hours, microseconds=microseconds)


TEXTS = [
    None,
    "",
    " \t ",
    ".,;",
    "The cat, the hat.",
    "THE dog--the cat; the end[1]",
    "the dog? Dog! (dog) 'dog' ¡dog! !!",
    "a---b a----b -.- [[z 3.14 http://x.org/a_b",
    "İ I ΟΔΟΣ ΟΔΟΣ.Α ÉCOLE Straße “Q” a—b",
    "a\x0bb c\xa0d e\x85f g\u2028h i\fj \ufeffmark back\\slash",
    "null nan 007 \U0001d4d0 \uffee 語 e\u0301!",
    "x " * 46_341,
    "one two three four five " * 3,
    "one two three four five " * 3,
    "only six seven six seven six seven",
]


def _generate_texts(count: int) -> list[str]:
    rng = random.Random(7)
    vocabulary = ["the", "cat", "dog", *(f"w{n}" for n in range(250))]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 25)))
        for _ in range(count)
    ]


def _build_paragraph_rows() -> list[tuple]:
    corpora = ["a", "A", "", None, "a ", "\U0001d4d0", "\uffee"]
    delays = [
        timedelta(0),
        timedelta(days=1),
        timedelta(days=1, microseconds=1),
        timedelta(-1),
    ]
    rows = []
    for n, text in enumerate(TEXTS + _generate_texts(120)):
        received_at = timestamp_at(6 * (n % 61), -(n % 2))
        written_at = None if n % 13 == 5 else received_at - delays[n % 4]
        line_no = (n // 3) * 1500 - 9000
        rows.append(
            (
                (n - 20) * 2**40,
                n % 11,
                line_no,
                corpora[n % 7],
                text,
                written_at,
                received_at,
            )
        )
    rows.append(
        (MAX_LONG, 50, 1, "alone", "solitary", timestamp_at(-500_000), timestamp_at(3))
    )
    rows.append(
        (MAX_LONG - 1, 51, 1, "wordless", "...", timestamp_at(9000), timestamp_at(700))
    )
    return rows + [rows[4]] * 70 + rows[10:20]


_COUNT_STRINGS = [
    *("1", "007", "3.0", "1.2E9", "1.50E1", "0.5E1", "1" + "0" * 30, "1." + "0" * 50),
    *(
        "0",
        "0.0",
        "-0",
        "0E999999999999",
        "-3",
        "-1.5",
        "1.5",
        "1.25E1",
        "1." + "0" * 50 + "1",
    ),
    *("0." + "0" * 60 + "2E61", "1E19", "1E400", "1E" + "9" * 400, str(2**63)),
    *(
        "",
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1E-1",
        "1E",
        "x",
        "NaN",
        "１",
        "1\u2028",
        "1\x85",
    ),
]
_STATS_LINES = [
    *(f"w{n}\t{count},2,4" for n, count in enumerate(_COUNT_STRINGS)),
    f"largest\t{MAX_LONG},{MAX_LONG}.0,9.223372036854775807E18",
    *(
        "",
        "notab",
        "\t1,1,1",
        "\t",
        "w\t",
        "w\t1,1",
        "w\t1,1,1,1",
        "w\t1,1,1,,,",
        "w\t\t1,1,1",
    ),
    *(
        "mixed\t0,1.5,x",
        "mixed\t0,1.5,1",
        "The\t1,1,1,junk,\t",
        " the\t1,1,1",
        "a,b\t1,2,4,,",
    ),
]
_RERUN_LINES = {
    1: ["the\t2,5,13", "same\t2,2,2", "gone\t1,1,1"],
    2: ["the\t1.0,1,1,1.0,0.0", "same\t1,1,1", "same\t1.0,1,1"],
    **dict.fromkeys((3, 4, 5, 6, 99), ["the\t7,7,7", "broken"]),
}

_SUMMARY_RECORDS = [
    ("the", ([2, 5, 13], [2.5, 0.25])),
    ("the", ([100, 100, 100], None)),
    ("The", ([1, 1, 1], [])),
    ("cat", ([10, 11, 13], [1.1, 0.09])),
    ("dog", ([10**18, 11 * 10**17, 13 * 10**17 - 1], None)),
    ("x", ([2, 3, 5], [1.5, 0.3])),
    ("hat", ([4, 4, 4], [NAN, 0.0])),
    ("six", ([2, 6, 6], [3.0, INF])),
    ("", ([1, 1, 1], [1.0, None])),
    ("huge", ([2, 2**32 - 1, 2**63 - 2**32], None)),
    ("vast", ([MAX_LONG, MAX_LONG, MAX_LONG], [1.0])),
    (None, ([1, 1, 1], [1.0, 0.0])),
    ("w1", None),
    *(
        ("w2", (invalid, [1.0, 0.0]))
        for invalid in (None, [], [1, 1], [1] * 4, [1, None, 1], [0] * 3)
    ),
]

_INVALID_VECTORS = [
    ("k", None),
    ("k", [1, None]),
    ("empty", []),
    ("mixed", [1]),
    ("mixed", []),
]

_SNAPSHOT_PAIRS = [
    (([1, 2], None), ([1, 2], None)),
    (([1, 2], None), ([2, 1], None)),
    (([1], None), ([1, 2], None)),
    (([2**53], None), ([2**53 + 1], None)),
    (([1], None), (None, [1.0])),
    (([], None), ([], None)),
    (([], None), (None, [])),
    (([None], None), ([None], None)),
    ((None, [NAN]), (None, [NAN])),
    ((None, [0.0, INF]), (None, [-0.0, INF])),
    ((None, None), (None, None)),
    (([1], [1.0]), ([1], [1.0])),
]

_FILES = [
    ("archive", "a.txt", b"The cat, the hat.\nTHE dog--the cat; the end[1]\n"),
    ("archive", "copy.log", b"The cat, the hat.\nTHE dog--the cat; the end[1]\n"),
    ("archive", "ends.TXT", b"a\r\nb\rc\n\nd\r\r\n"),
    ("archive", "_hidden.txt", b"hidden"),
    ("archive", "_also=hidden.log", b"hidden"),
    ("press", ".hidden.log", b"hidden"),
    ("press", "mark.txt", b"\xef\xbb\xbf\xef\xbb\xbfa\n\xef\xbb\xbfb"),
    ("press", "only mark.txt", b"\xef\xbb\xbf"),
    ("press", "empty", b""),
    ("press", "blank.log", b"\n"),
    ("old notes", "a+b %20 é.log", b"d\xffe caf\xe9\n\xed\xa0\x80 cut \xe2\x82"),
    ("odd [1] {a,b}*", "k=v", b"\n the\r\nthe \r\n \t\r\n\r\nthe\n\x0c\nthe\n "),
    ("year=2024", "plain", b"the end-\n-of it"),
    ("_under", "seen", b"the folder's name hides nothing"),
]

_KEYED_LINES = [
    *(
        "k1\tRed red blue",
        "k1\tred\tgreen",
        "K1\tred",
        "k1 \tred",
        "no tab here",
        "\tblue",
    ),
    *(
        "\tblue",
        "",
        "\t",
        "k2\tend-",
        "k2\t-start",
        *(f"hot\t{text or ''}" for text in TEXTS),
    ),
]


def _build_embedding_rows() -> list[tuple]:
    rng = random.Random(11)
    vectors = [[rng.gauss(n % 3, 1) for _ in range(64)] for n in range(40)]
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([value, *vectors[0][1:]] for value in (None, NAN, INF)),
    ]
    rows = [*invalid_vectors, vectors[0], *vectors]
    return [(100 + n, vector, n % 3 or None) for n, vector in enumerate(rows)]


_SEARCH_PHRASES = [
    None,
    "",
    "?",
    "the",
    "The THE cat",
    "the",
    "absent",
    "x w3 absent",
    "the dog w0 w9",
]
_GENRES = ["tale", "Tale", None]

ROWS_BY_TABLE = {
    "paragraphs": _build_paragraph_rows(),
    "books": [
        *(
            (n, f"title {n % 3}", ["qaa", None][n % 2], _GENRES[n % 3])
            for n in range(9)
        ),
        (51, None, "qab", "only wordless"),
        (60, "no paragraphs", None, "unused"),
    ],
    "paragraph_edits": [
        (1, MAX_LONG, True, "ignored", timestamp_at(1), timestamp_at(1)),
        (2, 0, False, "older", timestamp_at(1), timestamp_at(9)),
        (3, 0, False, "newer newer", timestamp_at(2), timestamp_at(2)),
        (3, 0, False, "newer newer", timestamp_at(2), timestamp_at(2)),
        (4, 2**40, True, None, timestamp_at(5), timestamp_at(5)),
        (5, 2**40, False, "wins the tie", timestamp_at(5), timestamp_at(4)),
        (6, -16 * 2**40, False, None, timestamp_at(1), timestamp_at(1)),
        (7, 12345, False, "created", timestamp_at(1), timestamp_at(1)),
        (8, 54321, True, "never existed", timestamp_at(1), timestamp_at(1)),
    ],
    "documents": [
        (n, text, ["en", None][n % 2], ["s", "S", "", None, "a/b=c"][n % 5])
        for n, text in enumerate(
            [*TEXTS, "a a\r\na\r\ra\n", "\n", "\r\n\r\nb", "a a\na a"]
        )
    ],
    "text_files": [(n, *file) for n, file in enumerate(_FILES)],
    "keyed_lines": [(n, f"file-{n % 3}", line) for n, line in enumerate(_KEYED_LINES)],
    "searches": list(enumerate(_SEARCH_PHRASES)),
    "stats_runs": [
        (1, 10, timestamp_at(0), timestamp_at(5)),
        (2, 10, timestamp_at(0), timestamp_at(5)),
        (3, 10, timestamp_at(0), timestamp_at(4)),
        (4, 10, timestamp_at(9), None),
        (5, 11, timestamp_at(0), None),
        (6, 12, timestamp_at(0), timestamp_at(1)),
    ],
    "stats_lines": [
        (n, run_id, n % 2, line)
        for n, (run_id, line) in enumerate(
            [(2, line) for line in _STATS_LINES]
            + [
                (run_id, line)
                for run_id, lines in _RERUN_LINES.items()
                for line in lines
            ]
        )
    ],
    "stats_records": [
        (n, f"shard-{n % 2}", *record) for n, record in enumerate(_SUMMARY_RECORDS)
    ],
    "long_vectors": [
        *_INVALID_VECTORS,
        *[("k", [1, -2])] * 20,
        *(("K", [2**53 + 1]), ("K", [2]), ("k ", [5]), ("", [0])),
        *(("tab\tkey", [1]), ("\ufeff", [1])),
        *(("cancels", [term]) for term in (MAX_LONG, MAX_LONG, -MAX_LONG - 1)),
    ],
    "double_vectors": [
        *_INVALID_VECTORS,
        *(("k", [0.5, 1.25]), ("k", [1.5, -0.25]), ("line\nend", [1.0])),
        ("odd", [NAN, INF, INF, -0.0, 5e-324, 1e300]),
        ("odd", [1.0, 1.0, -INF, -0.0, 0.1, 1e300]),
    ],
    "vector_snapshots": [
        *(
            (f"pair {n}", snapshot, *vectors)
            for n, pair in enumerate(_SNAPSHOT_PAIRS)
            for snapshot, vectors in zip(("before", "after"), pair)
        ),
        *(("twice", snapshot, [1], None) for snapshot in ("before", "before", "after")),
        *(
            ("new", "after", [1], None),
            ("new", "Before", [1], None),
            ("other", "later", [1], None),
        ),
    ],
    "embeddings": _build_embedding_rows(),
}


def write(data_dir: Path, rows_by_table: Mapping[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; tables not provided are written empty."""
    for name, ddl in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
