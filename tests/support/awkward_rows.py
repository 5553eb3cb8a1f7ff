"""Edge-case rows for every rule. All rows, including the malformed ones, are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

# Just before the UTC day on which daylight saving time starts in the test session's time zone.
START = datetime(2026, 3, 7, 23, 59, 57, tzinfo=UTC)


def random_text(seed, length=40):
    """Generate ``length`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("bcdfgklmnprstvz", k=6)) for _ in range(length))


def near_duplicate_chain(seed, count, length=40, step=2):
    """Generate ``count`` texts, each a near-duplicate of the previous one."""
    words = random_text(seed, length + count * step).split()
    return [" ".join(words[i * step :][:length]) for i in range(count)]


def _timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


TEXTS = [
    None,
    "",
    " \t\n",
    "\N{IDEOGRAPHIC SPACE}\x1f\x85",
    "!!! 123 ###",
    "!!! 123 456 ###",
    "the of and",
    "mine",
    "minhash",
    "The MINHASH 7",
    "\N{KELVIN SIGN}elvin İstanbul scale",
    "kelvin i stanbul scale",
    "ΟΔΟΣ ΚΑΙ ΠΟΛΗ",
    "οδος και πολη",
    "日本語のとても長い文章はひとつのトークンになります 二つ目",
    "日本語のとても長い文章はひとつのトークンになります、二つ目",
    "café naïve e\N{COMBINING ACUTE ACCENT}te 😀 zero\N{ZERO WIDTH SPACE}width no\xa0break",
    "x" * 46 + " y " + "z" * 200,
    "x" * 46 + ", y; " + "z" * 200,
    "echo echo echo echo",
    "😀" * 1700,
    random_text(1, 600),
    random_text(1, 590),
    " ".join(reversed(random_text(2).split())),
    *[random_text(2)] * 9,
    random_text(2).upper(),
    *(f"{random_text(2)} {random_text(100 + n, 1)}" for n in range(8)),
    *near_duplicate_chain(3, 12),
    *(f"{random_text(200 + n, 3 + n)} {random_text(4, 12)}" for n in range(10)),
]

NAMES = [
    ".txt",
    " padded .txt",
    'quote", comma.txt',
    "#hash.txt",
    "A.TXT",
    "a.txt",
    "no ending",
    "007",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}.txt",
    "😀.txt",
    "back\\slash.txt",
    "memo.V2.txt",
    "memoxv2.txt",
    "two\nlines.txt",
    *(f"Report {n}.txt" for n in range(len(TEXTS))),
]

CONTENTS = [
    None,
    b"",
    b"\n",
    b"one\r\ntwo\rthree\n\n",
    b"split\r\xff\nbreak",
    b"\xef\xbb\xbfmark \x00 kept \xef\xbf\xbd too \xe9 lost",
    b"over\xc0\xaflong \xed\xa0\x80 half \xf0\x9f\x98 cut \xf4\x90\x80\x80 high \xf0\x9f\x98\x80",
    "wide text".encode("utf-16"),
    "same line\nsame line\nnot\N{LINE SEPARATOR}broken\x85here".encode(),
    b"other words\nsame line",
    *[random_text(2).encode()] * 5,
    *(text.encode() for text in near_duplicate_chain(3, 14)),
]

UPLOAD_FILENAMES = [
    "../x/a",
    "A.TXT",
    "a.md",
    "d/./",
    "..",
    "x/ ",
    " . ",
    "c:\\b",
    "",
    7,
    None,
    "a",
    "a",
    "q",
]

PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    '[{"text": "in a list"}]',
    '{"text": "trailing"} x',
    '{"text": "comma",}',
    '{"text": "lax", "n": NaN}',
    "{'text': 'single quotes'}",
    ' {"text": "padded"}\n',
    '{"text": 7}',
    '{"Text": "wrong case"}',
    '{"text": "first", "text": " last\\u001f"}',
    '{"text": "first", "text": null}',
    '{"documents": null, "text": "ignored"}',
    '{"documents": []}',
    '{"documents": "no list"}',
    '{"documents": [{"text": " "}, null]}',
    '{"documents": [{"text":"a"}, 7, "{\\"text\\": \\"quoted\\"}", [{"text":"b"}], {"text":"c"}]}',
    *(
        json.dumps({"text": text, "filename": name})
        for text, name in zip(
            [*near_duplicate_chain(3, 9), *[random_text(2)] * 4, 'say "é"\n\\ 😀'],
            UPLOAD_FILENAMES,
        )
    ),
]

MESSAGE_VALUES = [
    None,
    b"",
    b"[]",
    b'{"doc_id": "bad", "text": "caf\xe9"}',
    b'\xef\xbb\xbf{"doc_id": "marked", "text": "x"}',
    b'{"doc_id": "two", "text": "x"}{"text": "y"}',
    b'{"doc_id": "tab", "text": "raw\ttab"}',
    b'{"doc_id": "none"}',
    b'{"doc_id": "nested", "text": {"text": "x"}}',
    b'{"doc_id": "a", "text": "\\u3000"}',
    b'{"doc_id": 123456789012345678901234567890, "text": "huge id"}',
    b'{"doc_id": -5, "text": "negative id"}',
    b'{"doc_id": 1.0, "text": "fraction id"}',
    b'{"doc_id": true, "text": "true id"}',
    b'{"doc_id": "", "text": "empty id"}',
    b'{"doc_id": "../../escape", "text": "123"}',
    *(
        json.dumps({"doc_id": "a", "text": text}).encode()
        for text in near_duplicate_chain(3, 6)
    ),
    *(
        json.dumps({"doc_id": f"Report {n}", "text": random_text(2)}).encode()
        for n in (1, 1, 12, 30, 31)
    ),
    *(
        json.dumps({"doc_id": f"Report {n}", "text": random_text(n)}).encode()
        for n in (12, 13, 30)
    ),
]

SCORES = [
    *(None, "", "NaN", "inf", "0,75", "80%", "0.5f", "0x1p-1", "1e999", ".", "1e"),
    *("\t1", "1\n", "\N{ARABIC-INDIC DIGIT ONE}"),
    *(
        " 0.7 ",
        ".5",
        "1.",
        "+0.9",
        "5e-01",
        "-0.1",
        "1.25",
        "0.29",
        "0.57",
        "0.58",
        "0",
        "0.6",
    ),
]


def _rows():
    names = NAMES[: len(TEXTS)]
    gaps = [0, 1.999999, 2, 0.5, 1, 1.5]
    timestamps = [
        _timestamp_at(sum(gaps[n % 6] for n in range(i)) - 12)
        for i in range(len(MESSAGE_VALUES))
    ]
    timestamps[-1], timestamps[-5] = _timestamp_at(-40 * 86_400), _timestamp_at(9_000)
    messages = [
        (9 * 10**9 + i, timestamps[i], value) for i, value in enumerate(MESSAGE_VALUES)
    ]
    # Every record is redelivered a day later; some first deliveries tie with a file or upload time.
    deliveries = [
        ([0, 6, 8_988][n % 3], value) for n, value in enumerate(MESSAGE_VALUES)
    ]
    deliveries += [(100_000, value) for value in MESSAGE_VALUES]
    paths = ["sub/in.txt", "old\\in.txt", "upper.TXT", "_hidden.txt", ".dot.txt"]
    return {
        "corpus_docs": list(zip(reversed(names), TEXTS)),
        "raw_files": [
            *(
                (f"Report {n}.txt", _timestamp_at(n // 2), content)
                for n, content in enumerate(CONTENTS)
            ),
            *((path, START, random_text(2).encode()) for path in paths + NAMES[:10]),
        ],
        "upload_requests": [
            (n, _timestamp_at(9_000 - n // 2), body) for n, body in enumerate(PAYLOADS)
        ],
        "doc_messages": messages + messages[::4],
        "topic_deliveries": [
            (
                -n,
                n % len(MESSAGE_VALUES) % 2,
                -(n % len(MESSAGE_VALUES) // 2) - 1,
                _timestamp_at(seconds),
                value,
            )
            for n, (seconds, value) in enumerate(deliveries)
        ],
        "saved_pairs": [
            *((f"Notes (d{n})", NAMES[n], score) for n, score in enumerate(SCORES)),
            *[("self", "self", "0.8"), ("x", "y", "0.95"), ("y", "x", "0.55")] * 2,
            *[
                (None, "x", "1"),
                ("x", "", "1"),
                ("doc1", "doc2", "similarity"),
                ("a\nb", " ", "1"),
            ],
            *(
                (f"link {n * 7 % 41}", f"link {(n + 1) * 7 % 41}", "0.7")
                for n in range(40)
            ),
        ],
        "snippets": [
            (-n, text)
            for n, text in enumerate(
                [*TEXTS[:20], "", " a  b ", "A\tb\v\f", "a b\xa0", "\r\n"], 1
            )
        ],
        "pair_reviews": [
            (
                -n - 1,
                name,
                [*names, None, "unknown"][n + n % 3],
                [True, False, None][n % 3],
            )
            for n, name in enumerate(names)
        ],
        "documents": [
            (-n, text, "en", [None, "", "web", "Web"][n % 4], 0)
            for n, text in enumerate(TEXTS, 1)
        ],
    }


def write_tables(sample_dir, output_dir):
    """Copy the sample tables to ``output_dir`` with the edge-case rows appended."""
    for name, rows in _rows().items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row)) for row in rows], sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
