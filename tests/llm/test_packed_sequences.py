from operator import xor

from starkiln.llm.queries import packed_sequences
from tests.llm.support import create_documents_df, generate_prose
from tests.llm.test_simhash import plain_fingerprint


def test_near_duplicates_are_packed_into_separate_sequences(spark, tmp_path):
    pairs = (
        (generate_prose(n, 150), f"{generate_prose(n, 150)} more")
        for n in range(10, 1000)
    )
    text, near_duplicate = next(
        pair
        for pair in pairs
        if xor(*map(plain_fingerprint, pair)).bit_count() in (1, 2)
    )
    rows = [
        (1, text),
        (None, near_duplicate),
        (1, text.replace(" ", "", 60)),
        (1, generate_prose(2, 20)),
        (None, None),
    ]
    docs = create_documents_df(
        spark, [(*row, "en", site) for row, site in zip(rows, "abcde")]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(row.source for row in pieces) == list("abcde")
    assert len({row.bin_id for row in pieces if row.source in "abc"}) == 3
    assert (
        len({row.cluster for row in pieces}) == len({row.bin_id for row in pieces}) == 3
    )
