"""Test the queries on a full corpus against brute-force references and held-out labels."""

import html
import re
from itertools import accumulate

import pytest

from tests.llm.support import checksum, encode_with_reference_tokenizer
from tests.llm.test_quality import compute_expected_counts
from tests.llm.test_simhash import (
    compute_reference_simhash,
    find_near_duplicate_pairs,
    find_connected_components,
)
from tests.support.compare import assert_same_rows, to_dict_by_key
from tillhouse.llm import queries
from tillhouse.llm.tokens.encoding import EOS_TOKEN_ID


@pytest.fixture(scope="module")
def exports_dir(corpus_dir):
    return corpus_dir


@pytest.fixture(scope="module")
def texts(corpus_table):
    return dict(
        sorted(to_dict_by_key(corpus_table("documents"), "doc_id", "text").items())
    )


def share(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


@pytest.mark.parametrize("job", [queries.stored_token_ids])
def test_stored_token_ids(job, job_rows, texts, byte_vocabulary):
    token_arrays = [
        [*encode_with_reference_tokenizer(byte_vocabulary, text), EOS_TOKEN_ID]
        for text in texts.values()
    ]
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum(ids),
        }
        for doc_id, start, ids in zip(
            texts, accumulate(map(len, token_arrays), initial=0), token_arrays
        )
    ]
    assert_same_rows(job_rows(job), expected)


@pytest.mark.parametrize("job", [queries.benchmark_contamination])
def test_contamination(job, job_rows, texts, corpus_table):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    benchmark_texts = [normalise(row["text"]) for row in corpus_table("benchmark")]
    flagged = to_dict_by_key(job_rows(job), "doc_id", "contaminated")
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalise(text).__contains__, benchmark_texts))
    }
    assert contaminated_ids and all(flagged[doc_id] for doc_id in contaminated_ids)
    assert sum(flagged.values()) <= 1.1 * len(contaminated_ids)


@pytest.mark.parametrize("job", [queries.token_counts])
def test_token_counts(job, job_rows, texts, byte_vocabulary):
    lengths = [
        len(encode_with_reference_tokenizer(byte_vocabulary, text))
        for text in texts.values()
    ]
    truncated = to_dict_by_key(job_rows(job), "context_limit", "truncated_tokens")
    assert all(
        truncated[limit] == sum(min(length, limit) for length in lengths)
        for limit in (512, 4096, max(lengths))
    )


@pytest.mark.parametrize("job", [queries.simhash_groups])
def test_near_duplicates(job, job_rows, texts):
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()
    }
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 4)
    )
    component_ids = {}
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": component_ids.setdefault(components[value], doc_id),
        }
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(job_rows(job), expected)


@pytest.mark.parametrize("job", [queries.page_texts])
def test_page_texts(job, job_rows, corpus_table):
    def extract_article(page):
        parts = re.split(
            r"</?(?:p|h1)>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub(r"<\w+>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(job_rows(job), map(extract_article, corpus_table("pages")))


@pytest.mark.parametrize("job", [queries.url_verdicts])
def test_url_verdicts(job, job_rows, corpus_table):
    rows = {row["page_id"]: row for row in job_rows(job)}
    for page in corpus_table("pages"):
        row, (host, path) = (
            rows.pop(page["page_id"]),
            re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups(),
        )
        matching_rules = {
            h + p: v
            for v, h, p in queries.URL_LIST
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        }
        rule = max(matching_rules, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert (
            row["verdict"] == matching_rules[rule]
            if rule
            else row["verdict"] in ("allow", "block")
        )
    assert not rows


@pytest.mark.parametrize("job", [queries.document_languages])
def test_languages(job, job_rows, corpus_table):
    language_labels = to_dict_by_key(corpus_table("documents"), "doc_id", "lang")
    assert (
        share(
            row["lang_pred"] == language_labels[row["doc_id"]]
            for row in job_rows(job)
            if row["held_out"]
        )
        > 0.98
    )


@pytest.mark.parametrize("job", [queries.document_quality])
def test_quality(job, job_rows, texts, corpus_table):
    assert all(
        compute_expected_counts(texts[row["doc_id"]]).items() <= row.items()
        for row in job_rows(job)
    )
    quality_labels = to_dict_by_key(corpus_table("labels"), "doc_id", "quality")
    eval_rows = [
        row
        for row in job_rows(job)
        if row["doc_id"] in quality_labels and not row["base_failed"]
    ]
    assert (
        share(row["kept"] == quality_labels[row["doc_id"]] for row in eval_rows) > 0.98
    )


@pytest.mark.parametrize("job", [queries.document_toxicity])
def test_toxicity(job, job_rows, corpus_table):
    toxicity_labels = to_dict_by_key(corpus_table("labels"), "doc_id", "toxic")
    held_out_rows = [
        row
        for row in job_rows(job)
        if row["held_out"] and row["doc_id"] in toxicity_labels
    ]
    assert (
        share(
            row["predicted"] for row in held_out_rows if toxicity_labels[row["doc_id"]]
        )
        > 0.8
    )
    assert (
        share(
            row["predicted"]
            for row in held_out_rows
            if not toxicity_labels[row["doc_id"]]
        )
        < 0.06
    )


@pytest.mark.parametrize("job", [queries.packed_pieces])
def test_packing(job, job_rows, texts, word_vocabulary):
    ids = {
        doc_id: [*encode_with_reference_tokenizer(word_vocabulary, text), EOS_TOKEN_ID]
        for doc_id, text in texts.items()
    }
    global_offset = 0
    for piece in sorted(
        job_rows(job), key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(global_offset, 4096)
        assert piece["ids_crc32"] == checksum(
            ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        global_offset += piece["length"]
    assert global_offset == sum(map(len, ids.values()))
