from random import Random

import pytest

from parcelyard.llm import queries
from parcelyard.llm.passage_dedup import remove_repeated_passages
from tests.helpers import rows_of
from tests.llm.corpora import documents, generate_text


def run_passage_dedup(spark, rows, *dedup_args):
    return rows_of(
        remove_repeated_passages(documents(spark, rows, "start", "spans"), *dedup_args),
        "doc_id",
        "text",
    )


def test_keeps_first_occurrence_of_line_and_reports_original_offsets(spark):
    rows = [
        (2, "😀 new\n  ＨＥＬＬＯ   World\r\n\nend\n😀 NEW"),
        (1, "hello world\nfirst"),
    ]
    first, second = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert tuple(first) == (1, "hello world\nfirst", [], 0)
    assert second.text == "😀 new\n  end\n" and second.removed_chars == 21
    assert [rows[0][1][start:end] for start, end in second.removed] == [
        "ＨＥＬＬＯ   World\r\n\n",
        "😀 NEW",
    ]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    rows = [(1, "a b\nc\n\nd"), (2, "d e\n \na\nb c\n\nc")]
    assert run_passage_dedup(spark, rows, "paragraph") == [rows[0], (2, "d e\n \nc")]


def test_removes_inline_duplicate_passage_and_keeps_short_repeats(spark):
    passage = " ".join(generate_text(seed, 14).capitalize() + "." for seed in range(5))
    rows = [
        (doc_id, f"All rights reserved.\nown{doc_id} start {passage} own{doc_id} end")
        for doc_id in range(3)
    ]
    deduplicated = [
        (doc_id, text.replace(f"{passage} ", "")) for doc_id, text in rows[1:]
    ]
    assert run_passage_dedup(spark, rows, "sentence", 50) == [rows[0], *deduplicated]


def test_removes_repeated_line_runs_only_when_long_enough(spark):
    rng = Random(1)
    lines = [" ".join([f"line{i}"] * rng.randint(1, 5)) for i in range(7)]
    docs, seen, expected = (
        [rng.sample(lines, rng.randint(1, 7)) for _ in range(60)],
        set(),
        [],
    )
    for doc_id, doc in enumerate(docs):
        runs = {
            tuple(doc[start:end]) for end in range(len(doc) + 1) for start in range(end)
        }
        removed_lines = {
            line
            for run in runs & seen
            if len(" ".join(run).split()) >= 8
            for line in run
        }
        expected.append(
            (doc_id, "".join(f"{line}\n" for line in doc if line not in removed_lines))
        )
        seen |= runs
    assert (
        run_passage_dedup(
            spark, enumerate("\n".join(doc) + "\n" for doc in docs), "line", 8
        )
        == expected
    )


def test_removes_long_passage_starting_and_ending_mid_sentence(spark, tmp_path):
    words = " ".join(
        generate_text(seed, 20).capitalize() + "." for seed in range(4)
    ).split()[10:]
    sizes = {1: 55, 2: 55, 3: 50, 4: 49}
    rows = [
        (doc_id, f"Before{doc_id} {' '.join(words[:size])} after{doc_id}.")
        for doc_id, size in sizes.items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows_of(queries.substring_dedup(spark, tmp_path), "doc_id", "text")
    assert actual == [rows[0], (2, "Before2 after2."), (3, "Before3 after3."), rows[3]]


def test_reports_repeated_lines_of_any_length_alongside_removed_passages(
    spark, tmp_path
):
    notice = "All rights reserved."
    passage = generate_text(1, 60)
    texts = [
        f"{notice}\n{passage}",
        f"own {passage} end\n{notice}",
        "a b\nc",
        "a b\nc",
        "hi\nHI\nbye",
        "new",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.substring_dedup(spark, tmp_path).orderBy("doc_id").collect()
    repeated_lines = [
        [text[start:end] for start, end in row.repeated_lines]
        for text, row in zip(texts, actual)
    ]
    assert repeated_lines == [[], [notice], [], ["a b\n", "c"], ["HI\n"], [], []]
    assert [row.text for row in actual] == [texts[0], f"own end\n{notice}", *texts[2:]]
    assert [row.removed_chars for row in actual] == [0, len(passage) + 1, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("length", [7, 50])
def test_word_ngram_dedup_matches_brute_force(spark, length):
    rng = Random(length)
    source = generate_text(1, 900).split() + ["ha"] * 130 + ["ho", "hi", "ho"] * 60
    docs = [
        ["solo"] * 2 * length,
        ["once"] * (2 * length - 1),
        rng.choices("ab", k=400),
    ]
    for _ in range(80):
        starts = rng.choices(range(len(source)), k=rng.randint(0, 3))
        docs.append(
            [
                word
                for start in starts
                for word in source[start : start + rng.randint(1, 3 * length)]
            ]
        )
    first_seen, expected = {}, []
    for doc_id, doc in enumerate(docs):
        removed_indices = set()
        for pos in range(len(doc) - length + 1):
            if first_seen.setdefault(tuple(doc[pos : pos + length]), (doc_id, pos)) <= (
                doc_id,
                pos - length,
            ):
                removed_indices.update(range(pos, pos + length))
        expected.append(
            (
                doc_id,
                "".join(
                    f"{word} " for i, word in enumerate(doc) if i not in removed_indices
                ),
            )
        )
    rows = enumerate("".join(f"{word} " for word in doc) for doc in docs)
    assert run_passage_dedup(spark, rows, "word", length) == expected


def test_word_dedup_normalises_words_and_preserves_edge_case_rows(spark):
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "hello wide world"),
        (4, "hello wide world"),
    ]
    rows = [*unchanged, (None, " 😀 ＨＥＬＬＯ\u3000Wide\r\n world end")]
    assert run_passage_dedup(spark, rows, "word", 3) == [*unchanged, (None, " 😀 end")]
    assert run_passage_dedup(spark, [], "word", 3) == []


def test_dedup_within_document_keeps_first_occurrence(spark):
    assert run_passage_dedup(spark, [(1, "ha\n" * 1_000)], "line", 3) == [
        (1, "ha\n" * 3)
    ]


def test_high_frequency_line_is_kept_only_in_first_document(spark):
    rows = [
        (doc_id, f"own {doc_id}\n" + "footer" * (doc_id % 3 == 1))
        for doc_id in range(12_000)
    ]
    assert run_passage_dedup(spark, rows) == [
        (doc_id, f"own {doc_id}\n" + "footer" * (doc_id == 1)) for doc_id, _ in rows
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"{i} {generate_text(i, 9)}" for i in range(20_000))
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, " \n\n"),
        (5, "twice"),
        (5, "twice"),
        (6, long_text),
    ]
    rows = [
        *unchanged,
        (7, "new\n" + long_text.rpartition("\n")[2]),
        (None, "twice\nno id"),
    ]
    assert run_passage_dedup(spark, rows) == [*unchanged, (7, "new\n"), (None, "no id")]
    assert run_passage_dedup(spark, []) == []
