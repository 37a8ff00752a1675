import inspect
import uuid
from pathlib import Path

import pytest

from featurelab.cli import build_parser, jobs, main
from tests.support import add_parquet_file, read_report, read_rows

INPUT_PATH_OPTION_BY_JOB = {
    "profile_csv": "csv_path",
    "text_files_to_dataset": "corpus_dir",
}


def test_runs_job_with_options_and_saves_result(tiny_data, tmp_path, capsys):
    options = ["--data-dir", tiny_data, "--output-dir", str(tmp_path), "--size", "7"]
    main(["vocabulary_build", *options, "--save", f"{tmp_path}/result"])
    assert "<PAD>" in capsys.readouterr().out
    by_id, by_token = (
        read_rows(tmp_path / name) for name in ("id_to_token", "token_to_id")
    )
    assert [row["token_id"] for row in by_id] == list(range(7))
    assert [row["token"] for row in by_token] == sorted(row["token"] for row in by_id)
    assert read_rows(tmp_path / "result") == by_id


def _run_job(tmp_path, job, **options):
    result_path = tmp_path / uuid.uuid4().hex
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main(
        [job, *(flag.removesuffix("=True") for flag in flags), f"--save={result_path}"]
    )
    return sorted(tuple(row.values()) for row in read_rows(result_path))


def test_converts_text_files_to_dataset(tmp_path):
    corpus_dir = tmp_path / "corpus"
    output_dir = tmp_path / "out"
    corpus_dir.mkdir()
    (corpus_dir / "2.txt").write_text("c\n" + "d " * 60 + "\nb\n")
    (corpus_dir / "1.txt").write_text("B a b\n\nA, c\nc\n")
    for _ in range(2):
        options = {"corpus_dir": corpus_dir, "output_dir": output_dir, "batch_size": 3}
        rows = _run_job(tmp_path, "text_files_to_dataset", **options)
    assert [(*row[:4], [n for n in row[4] if n]) for row in rows] == [
        (0, "train", 0, 3, [3, 5, 3]),
        (1, "train", 0, 0, []),
        (2, "train", 0, 3, [5, 6, 4]),
        (3, "train", 1, 1, [4]),
        (4, "val", 0, 1, [4]),
        (5, "test", 0, 60, [2] * 50),
        (6, "test", 0, 1, [3]),
    ]
    assert (
        read_report(output_dir, "vocabulary_size")
        == len(read_rows(output_dir / "vocabulary"))
        == 7
    )
    assert list(read_report(output_dir, "text_lengths")[0].values()) == [
        7,
        69,
        69 / 7,
        0,
        60,
    ]
    with pytest.raises(ValueError, match="would overlap the input"):
        _run_job(
            tmp_path,
            "text_files_to_dataset",
            corpus_dir=corpus_dir,
            output_dir=corpus_dir,
        )
    assert sorted(file.name for file in corpus_dir.iterdir()) == ["1.txt", "2.txt"]


def test_profiles_csv_directory_with_inferred_schema(tmp_path):
    (tmp_path / "csv").mkdir()
    header = "id,size.cm,note,never\n"
    (tmp_path / "csv/a.csv").write_text(header + '1,10,"two\nlines",\n2,NA,7,\n')
    (tmp_path / "csv/b.csv").write_text(header + "3,20, 8,null\n4,30,,\n")
    rows = _run_job(tmp_path, "profile_csv", csv_path=tmp_path / "csv", multi_line=True)
    assert rows == [
        pytest.approx(
            (1, "id", "integer", 4, 0, 2.5, (5 / 3) ** 0.5, 1, 1.75, 2.5, 3.25, 4)
        ),
        pytest.approx((2, "size.cm", "float", 4, 1, 20, 10, 10, 15, 20, 25, 30)),
        (3, "note", "text", 4, 1, *[None] * 7),
        (4, "never", "float", 4, 4, *[None] * 7),
    ]


def test_evaluates_saved_bundle_on_new_data_without_modifying_bundle(tmp_path):
    train_rows = [(n, "good" if n % 2 else "bad", n % 2) for n in range(40)]
    data_dir = add_parquet_file(tmp_path / "taught", "sentences", train_rows)
    _run_job(
        tmp_path, "experiment_bundle_reload", data_dir=data_dir, output_dir=tmp_path
    )
    bundle_dir = tmp_path / "bundle"
    output_dir = tmp_path / "out"
    original_mtimes = {file: file.stat().st_mtime_ns for file in bundle_dir.rglob("*")}

    eval_rows = [
        (1, "Good", 1),
        (2, "bad", 0),
        (3, "bad", 1),
        (4, "good", None),
        (5, "GOOD", 1),
    ]
    data_dir = add_parquet_file(tmp_path / "others", "sentences", eval_rows)
    rows = _run_job(
        tmp_path,
        "evaluate_bundle",
        data_dir=data_dir,
        bundle_dir=bundle_dir,
        output_dir=output_dir,
    )
    assert [(*row[:4], row[4][0], row[6]) for row in rows[:4]] == [
        (1, "clean", 1, "Good", 3, 1),
        (1, "semantic", 1, "good", 3, 1),
        (1, "syntactic", 1, "Good", 3, 1),
        (2, "clean", 0, "bad", 2, 0),
    ]
    assert [row[7:] for row in rows] == [
        pytest.approx((3 / 4, (3 * 4 / 5 + 2 / 3) / 4))
    ] * 12
    assert {row["most_harmful"] for row in read_report(output_dir, "conditions")} == {
        "syntactic"
    }
    assert len(read_report(output_dir, "classes")) == 3 * 5
    assert {
        file: file.stat().st_mtime_ns for file in bundle_dir.rglob("*")
    } == original_mtimes


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["text_tokenize"], "required: --data-dir"),
    ],
)
def test_error_message_names_missing_or_invalid_option(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_every_job_is_documented_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = build_parser().format_help()
    for name, job in jobs().items():
        session_param, input_param, *_ = inspect.signature(job).parameters
        assert (session_param, input_param) == (
            "spark",
            INPUT_PATH_OPTION_BY_JOB.get(name, "data_dir"),
        )
        assert name in usage
        assert f"`{name}`" in readme
