"""End-to-end tests for the corpus CLI."""

import pandas as pd
import pytest

from tallyforge.llm.__main__ import main


@pytest.mark.usefixtures("spark")
def test_writes_query_result_as_parquet(sample_dir, tmp_path):
    main(["benchmark_contamination", sample_dir, str(tmp_path / "report")])
    report = pd.read_parquet(tmp_path / "report")
    assert len(report) == len(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    assert 0 < report.contaminated.mean() < 0.1


@pytest.mark.usefixtures("spark")
def test_page_verdicts_applies_blocklist_and_rules(tmp_path):
    # These URLs are made up for the test.
    expected = {
        "https://www.spam.test/offer/?utm_source=mail": "block",
        "https://spam.test/other": "allow",
        "http://bare.test/go?to=http://next.test": "block",
        "http://cdn.ads.test": "block",
        "http://ads.test/about/us": "allow",
        "http://remark.test/": "allow",
        None: "allow",
    }
    lines = ["# see http://remark.test/", "", " http://spam.test/offer\t"]
    lines += ["bare.test/go?to=http://next.test", "ads.test/about/us"]
    (tmp_path / "list.txt").write_text("\r\n".join(lines))
    pages = pd.DataFrame({"page_id": range(len(expected)), "url": list(expected)})
    pages.to_parquet(tmp_path / "pages.parquet")

    options = ["--blocklist", str(tmp_path / "list.txt")]
    options += ["--block", "ADS.test", "--allow", "ads.test/about"]
    main(["page_verdicts", str(tmp_path), str(tmp_path / "verdicts"), *options])
    verdicts = pd.read_parquet(tmp_path / "verdicts").sort_values("page_id").verdict
    assert list(verdicts) == list(expected.values())


def test_rejects_rule_with_url_scheme(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "page_verdicts",
                "data",
                "out",
                "--blocklist",
                "list",
                "--block",
                "http://ads.test",
            ]
        )
    assert "without a scheme" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_mixed_corpus_respects_source_weights(tmp_path):
    sources = ["web"] * 3000 + ["books"] * 500 + ["spam"] * 500
    docs = pd.DataFrame(
        {"doc_id": range(len(sources)), "text": "same size", "source": sources}
    )
    docs.to_parquet(tmp_path / "documents.parquet")

    options = ["--weights", '{"books": 3, "web": 1}', "--epochs", "2", "--seed", "5"]
    main(["mixed_corpus", str(tmp_path), str(tmp_path / "mix"), *options])
    counts = pd.read_parquet(tmp_path / "mix").source.value_counts().to_dict()
    assert counts == pytest.approx({"books": 6000, "web": 2000}, rel=0.08)
