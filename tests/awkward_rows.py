"""Small edge-case test tables. All names, texts and malformed records are synthetic."""

from datetime import datetime, timedelta, timezone

import numpy as np

NAN, INF = float("nan"), float("inf")
MAX_INT, MAX_LONG = 2**31 - 1, 2**63 - 1


def timestamp_on_day(day_offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)


PASSENGERS = [
    (-MAX_LONG, 0, 3, "Reed, Mr. Al", "male", 20.0, 1, 0, "007", 0.1, None, "S"),
    (2, 1, 1, 'Lane, Mrs. Bo "Dee", Sr', "female", 38.0, 1, 0, "7", 0.1, "C12", "C"),
    (3, 0, 3, "Moss, Master. Ed", "male", 5.0, 3, 1, "NA", 0.1, "", "S"),
    (4, 0, 3, "St. Clair, Mr. Fin", "male", NAN, 0, 0, " 7", NAN, "F G10", "Q"),
    (5, 1, 1, "  Park, Miss. Gem ", "female", None, 0, 0, "", 0.1, "c7", None),
    (6, 2, 1, "Quin, mr. Hal\\", "male", 45.0, 0, 0, "#1", 0.1, ".9", "C"),
    (7, 1, 2, "No Title", "female", None, 0, 2, '"', None, "`x", ""),
    (8, None, None, None, "male", None, None, None, None, None, None, None),
    (
        9,
        1,
        1,
        "Two\nLines,\r\nMiss. Ré\r",
        "Male",
        -0.0,
        0,
        None,
        "\uffee",
        0.1,
        "😀1",
        "c",
    ),
    (10, 0, 1, "", "female ", 0.0, MAX_INT, MAX_INT, "😀", 0.1, " ", " "),
    (2**40, 1, 2, "Ñu, Miss.", "", None, 1, -1, "\ufeffx\x00", 0.1, "Unknown", "S.1"),
    (2**53 + 1, 0, 3, "Mr", None, 1e-7, 0, 0, "7", 0.1, "A", None),
    (2**53 + 2, 0, 3, "éMr. X", "male", None, 0, 0, "7", 0.1, "Z", None),
    (MAX_LONG, 1, 3, "Vek, Mrs. Ul", "other", 30.5, 0, 0, "a,b", 0.1, "C1", None),
]

RAW_LINES = [
    '2,0,1,"Lane, Mrs. Bo ""Dee""",female,39,1,0,007,71.5,C12,C',
    '2,1,1,"Lane, Mrs. Bo",female,NA,"N/A",NaN,nan,NULL,null,""',
    '+20,-0,003,Plain "quoted" name,male,.5,1,0, 7 ,5.,T,S',
    "21,1,2,Far Mr. Out,female,1e1,0,0,x,-2.5E-3,,",
    f"{MAX_LONG},{MAX_INT},1,Edge,Male,1,0,0,x,1,G6,Q",
    f"{MAX_LONG + 1},1,1,Too long an id,male,1,0,0,x,1,,",
    f"22,{MAX_INT + 1},1,Too large a flag,male,1,0,0,x,1,,",
    "23,1.0,1,Decimal flag,male,1,0,0,x,1,,",
    "24,1,1,Endless,male,1e999,0,0,x,1,,",
    "25,1,1,Endless,male,Infinity,0,0,x,1,,",
    "26,1,1,Suffix,male,1d,0,0,x,1,,",
    "27, 1,1,Padded,male,1,0,0,x,1,,",
    "28,1,1,Other digits,male,٣,0,0,x,1,,",
    "29,1,1,Point,male,.,0,0,x,1,,",
    ",1,1,No id,male,1,0,0,x,1,,",
    '30,1,1,"Open quote,male,1,0,0,x,1,,',
    '31,1,1,"Closed" early,male,1,0,0,x,1,,',
    '32,1,1,"Ends doubled"",male,1,0,0,x,1,,',
    "33,1,1,Unquoted, comma,male,1,0,0,x,1,,",
    "34,1,1,Cut",
    '"35","1","1","""","na","2","0","0",",","3","\u2028","S\r"',
    "",
    " ",
    ",,,,,,,,,,,",
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
    '36,1,1,"' + 'long "" name, ' * 5000 + '",male,1,0,0,x,1,,',
]

MANIFEST_LINES = [
    (
        1,
        "a.csv",
        1,
        "1,1,1,Header that looks like a record,male,1,0,0,x,1,,",
        timestamp_on_day(5),
    ),
    *(
        (line_no, "a.csv", line_no, line, timestamp_on_day(5))
        for line_no, line in enumerate(RAW_LINES, 2)
    ),
    (100, "late.csv", 2, "2,0,3,Older record,female,1,0,0,1,1,,S", timestamp_on_day(1)),
    (101, "late.csv", 3, "3,,3,Only record,male,2,0,0,2,1.5,,S", timestamp_on_day(1)),
    (102, "broken.csv", 2, "nothing usable", timestamp_on_day(2)),
]

TEXTS = [
    "B a b",
    "A c, ñu.",
    None,
    "",
    " \t\u00a0\r\n",
    "Solo",
    "<PAD> <UNK> ñu ÑU",
    "good not bad good good not",
    "not good bad bad ДА 😀😀 丙亭",
    "  Three  Short\tones ",
    "a_b 3.14 l'eau x\u2028y\x85z\x1c",
    " ".join(f"w{i % 70}" for i in range(49)) + " not good" + " bad" * 400,
    "good not bad good good not",
    "bad good",
]
SENTENCES = [
    (-MAX_LONG + i * 2**60, text, [1, 0, 1, None, 0, -1, 1][i % 7])
    for i, text in enumerate(TEXTS)
]
NGRAM_WEIGHTS = [
    ("good", 1.5),
    ("bad", -1.5),
    ("not good", -4.0),
    ("ñu", 0.25),
    ("solo", -900.0),
]


def random_pixels(seed: int) -> list[int]:
    return np.random.default_rng(seed).integers(0, 256, 3072).tolist()


IMAGES = [
    (-5, "train", 0, 32, 32, 3, random_pixels(1)),
    (1, "train", 9, 32, 32, 3, random_pixels(2)),
    (2, "train", 9, 32, 32, 3, random_pixels(2)),
    (3, "train", 4, 32, 32, 3, [255] * 3072),
    (MAX_LONG, "test", 4, 32, 32, 3, random_pixels(3)),
    (5, "test", 10, 32, 32, 3, random_pixels(4)),
    (6, "test", None, 32, 32, 3, [0] * 3072),
    (7, "Train", 1, 32, 32, 3, random_pixels(5)),
    (8, None, -1, 32, 32, 3, random_pixels(6)),
    (9, None, 1, 32, 32, 3, random_pixels(7)),
    (10, "train", 1, 32, 32, 3, None),
    (11, "train", 1, 32, None, 3, random_pixels(8)),
    (12, "train", 1, 16, 64, 3, random_pixels(9)),
    (13, "train", 1, 32, 32, 3, []),
    (14, "train", 1, 32, 32, 3, [*random_pixels(10)[1:], None]),
    (15, "train", 1, 32, 32, 3, [256, *random_pixels(11)[1:]]),
    (16, "train", 1, 32, 32, 3, [None] * 3072),
    (17, "train", 1, 1, 2, 3, [0, 51, 255, 255, 51, 0]),
    (18, "test", 1, 2, 1, 1, [-32768, 32767]),
    (19, "test", 1, -1, -2, 1, [1, 2]),
    (20, "test", 1, MAX_INT, MAX_INT, MAX_INT, [1]),
    (21, "test", 1, 0, 0, 0, []),
]

TRAINING_RUNS = [
    (1, 1, "dense", "fw_a", 128, timestamp_on_day(1)),
    (2, 1, "dense", "fw_a", 128, timestamp_on_day(1)),
    (3, 1, "conv", "fw_b", 128, timestamp_on_day(2)),
    (4, 1, "conv", "fw_c", 128, timestamp_on_day(3)),
    (5, 2, "transformer", "fw_a", 32, timestamp_on_day(1)),
    (6, 3, "conv", "fw_a", 128, timestamp_on_day(1)),
    (7, 1, "dense", "fw_a", 128, timestamp_on_day(9)),
]

EPOCH_HISTORY = [
    (1, 1, 1, "val", 1.0, 0.9, False, timestamp_on_day(1)),
    (2, 1, 2, "val", 0.9, 55.0, True, timestamp_on_day(2)),
    (2, 1, 2, "val", 0.9, 55.0, True, timestamp_on_day(2)),
    (3, 1, 2, "train", NAN, 0.7, False, timestamp_on_day(2)),
    (4, 2, 1, "val", None, 0.3, False, timestamp_on_day(1)),
    (5, 2, 2, "val", 0.5, 0.8, False, timestamp_on_day(2)),
    (6, 2, 2, "val", NAN, NAN, False, timestamp_on_day(2)),
    (8, 3, 1, "val", 0.5, 0.2, False, timestamp_on_day(1)),
    (7, 3, 1, "val", 0.4, 0.4, False, timestamp_on_day(5)),
    (9, 3, 1, "train", INF, 0.1, False, timestamp_on_day(1)),
    (10, 3, 2, "test", 0.1, 0.99, False, timestamp_on_day(6)),
    (11, 4, 1, "val", 0.1, 0.5, False, timestamp_on_day(1)),
    (12, 5, 3, "val", 0.1, 0.6, False, timestamp_on_day(1)),
    (13, 5, 1, "val", 0.2, 0.7, False, timestamp_on_day(8)),
    (14, 6, 1, "val", 0.1, 0.0, False, timestamp_on_day(1)),
    (15, 7, 1, "val", 0.1, None, False, timestamp_on_day(9)),
    (16, 99, 1, "val", 0.1, 0.5, False, timestamp_on_day(1)),
    (17, 99, 1, "train", 0.1, 0.5, False, timestamp_on_day(1)),
]

# Columns: run, split, noise type, noise level, batch, label, scores, is_logit.
_LOGGED = [
    (1, "train", "clean", 0.0, 0, 1, [1.0, 3.0, 3.0], True),
    (1, "train", "clean", 0.0, 0, 0, [1000.0, 1000.0], True),
    (1, "train", "clean", 0.0, 1, 0, [0.0, 1.0], False),
    (1, "val", "clean", 0.0, 0, 1, [3e38, -3e38], True),
    (1, "val", "clean", 0.0, 0, 0, [-0.0, 0.0], True),
    (1, "val", "clean", 0.0, 0, 0, [2.0], False),
    (1, "val", "clean", 0.0, 0, 2, [0.2, 0.8], False),
    (1, "val", "clean", 0.0, 0, -1, [0.2, 0.8], False),
    (1, "val", "clean", 0.0, 0, None, [0.2, 0.8], False),
    (1, "val", "clean", 0.0, 0, 0, None, True),
    (1, "val", "clean", 0.0, 0, 0, [], True),
    (1, "val", "clean", 0.0, 0, 0, [1.0, None], True),
    (1, "val", "clean", 0.0, 0, 0, [1.0, NAN], True),
    (1, "val", "clean", 0.0, 0, 0, [1.0, -INF], True),
    (1, "test", "clean", 0.0, 0, 0, [1.0, 0.0], True),
    (1, "test", "clean", 0.1, 0, 0, [0.0, 0.0, 1.0], True),
    (1, "test", "semantic", 0.2, 0, 0, [0.0, 1.0], True),
    (1, "test", "semantic", 0.0, 0, 1, [0.0, 1.0], True),
    (1, "test", "syntactic", 0.2, 0, 1, [0.0, 1.0], True),
    (2, "test", "clean", 0.0, 0, 0, [0.0, 1.0], True),
    (2, "test", "semantic", 0.2, 0, 1, [0.0, 1.0], True),
    (2, "test", "syntactic", 0.2, 0, 0, [0.0, 1.0], True),
    (3, "test", "clean", 0.0, 0, 1, [0.0, 1.0], True),
    (3, "test", "semantic", 0.2, 0, 1, [0.0, 1.0], True),
    (3, "test", "syntactic", 0.2, 0, 1, [0.0, 1.0], True),
    (4, "test", "clean", 0.0, 0, 1, [0.0, 1.0], True),
    (4, "test", "other", 0.2, 0, 1, [0.0, 1.0], True),
    (4, "test", "semantic", 0.2, 0, 0, [-1.0, None], True),
    (4, "test", "syntactic", 0.2, 0, 0, [-1.0, -2.0], True),
]
_SCORES = [
    (
        i,
        run,
        1,
        split,
        noise,
        level,
        batch,
        i,
        label,
        scores,
        is_logit,
        timestamp_on_day(i),
    )
    for i, (run, split, noise, level, batch, label, scores, is_logit) in enumerate(
        _LOGGED
    )
]

TABLES = {
    "passengers": PASSENGERS,
    "manifest_lines": MANIFEST_LINES,
    "sentences": SENTENCES,
    "documents": [row[:2] for row in SENTENCES],
    "ngram_weights": NGRAM_WEIGHTS,
    "images": IMAGES,
    "training_runs": TRAINING_RUNS,
    "epoch_history": EPOCH_HISTORY,
    "sample_scores": _SCORES + _SCORES[::3],
}
