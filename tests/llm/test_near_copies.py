from random import Random

from hearthfeed.llm.line_dedup import delete_copied_lines
from hearthfeed.llm.near_duplicates import SimilarityConfig
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.llm.test_near_duplicates import brute_force_similar_pairs
from tests.support.compare import collect_sorted_tuples


def make_near_copy_rows() -> list[tuple]:
    """Build near-duplicates sharing a first line, above and below the similarity threshold, plus a pair exactly at it."""
    rng = Random(2)
    first_line = generate_text("opening", 25)
    body_words = words(generate_text("rest", 100))
    rows = [(100, f"{first_line}\n{' '.join(body_words)}")]
    for doc_id in range(101, 250):
        edit_positions = set(rng.sample(range(100), rng.randint(1, 7)))
        rows.append(
            (
                doc_id,
                f"{first_line}\n{' '.join(str(doc_id) if n in edit_positions else body_words[n] for n in range(100))}",
            )
        )
    # A text with 30 shingles, plus variants with 10 and 11 extra shingles.
    short_text = f"{generate_text('first', 25)}\n{generate_text('second', 9)}"
    return [
        *rows,
        (300, short_text),
        (301, f"{short_text} {generate_text(301, 10)}"),
        (302, f"{short_text} {generate_text(302, 11)}"),
        rows[1],
    ]


def test_deletes_all_lines_only_when_document_is_near_duplicate_of_source(large):
    rows = make_near_copy_rows() + make_edge_case_rows()
    docs_df = documents(large, rows, clashing=True)
    texts = {row[0]: row[1] for row in rows}
    expected = [
        (
            doc_id,
            (
                ""
                if any(
                    brute_force_similar_pairs([texts[doc_id], texts[source_id]])
                    for source_id in source_ids
                )
                else deduped_text
            ),
        )
        for doc_id, deduped_text, source_ids in collect_sorted_tuples(
            delete_copied_lines(docs_df), "doc_id", "text", "copied_from"
        )
    ]
    actual = collect_sorted_tuples(
        delete_copied_lines(docs_df, whole_from=SimilarityConfig()), "doc_id", "text"
    )
    emptied_ids = {doc_id for doc_id, deduped_text in actual if deduped_text == ""}
    assert actual == sort_rows(expected)
    assert 30 < len(emptied_ids) < 120 and emptied_ids & {100, 300, 301, 302} == {301}
