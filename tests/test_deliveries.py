"""Test that files are identified by delivery, name and checksum, using synthetic feed data."""

import gzip
import json

import pytest

from mainstreet.jobs import load, manifest_load
from mainstreet.jobs.deliveries import read_delivery
from mainstreet.sources import files
from mainstreet.sources.feed_files import DeliveryError, file_checksums
from tests.support import row_multiset, get_file_mtimes, session_settings


def write_delivery(folder, **texts_by_feed):
    folder.mkdir(exist_ok=True)
    for feed, texts in texts_by_feed.items():
        lines = (text if text == "{" else json.dumps({"text": text}) for text in texts)
        (folder / f"{feed}.json").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def outcomes(report_df):
    return row_multiset(report_df.drop("feed"))


def test_checksum_depends_on_content_not_compression_or_partitioning(spark, tmp_path):
    lines = [f'{{"n": {n % 170}}}\n' for n in range(500)]
    content = "".join(lines)
    variants = {
        "plain": content,
        "swapped": "".join([lines[1], lines[0], *lines[2:]]),
        "turned": "".join(lines[250:] + lines[:250]),
        "one digit": content.replace("169", "168", 1),
        "doubled": content * 2,
        "blank": "\n",
        "empty": "",
    }
    for name, text in variants.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(content.encode()))
    (tmp_path / "parts").mkdir()
    for i, (start, stop) in enumerate([(0, 7), (7, 7), (7, 400), (400, 500)]):
        (tmp_path / "parts" / f"part-{i}").write_text("".join(lines[start:stop]))

    def compute_checksums():
        names = [*variants, "packed.gz", "parts"]
        return dict(file_checksums(spark, str(tmp_path), names).collect())

    checksums = compute_checksums()
    assert checksums["plain"] == checksums["packed.gz"] == checksums["parts"]
    assert len({checksums[name] for name in variants}) == len(variants)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert compute_checksums() == checksums


def test_delivery_load_is_idempotent_and_rejects_changed_files(store, tmp_path, caplog):
    april_dir = write_delivery(tmp_path / "april", tip=["a", "{"], review=["same"])
    may_dir = write_delivery(tmp_path / "may", tip=["m"], review=["same"])
    manifest_load.load_deliveries({"april": april_dir}, store)
    assert outcomes(
        manifest_load.load_deliveries({"april": april_dir, "may": may_dir}, store)
    ) == row_multiset(
        [
            *(
                ("april", f"{feed}.json", "already_loaded", 0, 0)
                for feed in ("tip", "review")
            ),
            *(("may", f"{feed}.json", "loaded", 1, 0) for feed in ("tip", "review")),
        ]
    )

    resent_dir = write_delivery(
        tmp_path / "resent", tip=["b", "{"], review=["same"], user=[], notes=["x"]
    )
    assert outcomes(
        manifest_load.load_deliveries({"april": resent_dir}, store)
    ) == row_multiset(
        [
            ("april", "tip.json", "refused", 0, 0),
            ("april", "review.json", "already_loaded", 0, 0),
            ("april", "user.json", "loaded", 0, 0),
            ("april", "notes.json", "unstated", 0, 0),
        ]
    )
    assert "refused tip.json of delivery april" in caplog.text
    assert row_multiset(store.read("tip").select("tip_text")) == row_multiset(
        [("a",), ("m",)]
    )
    quarantined_df = (
        load.quarantine(store).read().select("delivery", "file_name", "raw_line")
    )
    assert quarantined_df.collect() == [("april", "tip.json", "{")]

    mtimes = get_file_mtimes(store.root)
    with pytest.raises(DeliveryError, match="nowhere"):
        manifest_load.load_deliveries(
            {"june": may_dir, "july": f"{tmp_path}/nowhere"}, store
        )
    wrong_feed_report_df = manifest_load.load_stated(
        may_dir, {"review": ["tip.json"]}, store
    )
    assert ("review", "tip.json", "refused", 0, 0) in row_multiset(wrong_feed_report_df)
    assert get_file_mtimes(store.root) == mtimes


def test_partial_load_cannot_resume_with_changed_content(store, tmp_path, monkeypatch):
    inbox_dir = write_delivery(tmp_path / "inbox", tip=["a"])
    original_rename = files.rename

    def fail_on_tip_rename(session, source, target):
        if "tip.parquet" in target:
            raise OSError("lost the cluster")
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(files, "rename", fail_on_tip_rename)
        manifest_load.load_deliveries({"april": inbox_dir}, store)
    with pytest.raises(DeliveryError, match="tip.json.*changed while half loaded"):
        manifest_load.load_deliveries(
            {"may": write_delivery(tmp_path / "inbox", tip=["m"])}, store
        )
    report_df = manifest_load.load_deliveries(
        {"april": write_delivery(tmp_path / "inbox", tip=["a"])}, store
    )
    assert outcomes(report_df) == row_multiset([("april", "tip.json", "loaded", 1, 0)])
    assert store.read("tip").select("tip_text").collect() == [("a",)]


def test_read_delivery_rejects_redelivery_with_different_files(store, tmp_path):
    inbox_dir = write_delivery(tmp_path / "inbox", tip=["a"], user=["u"])
    for _ in range(2):
        assert read_delivery(store, inbox_dir, "april").count() == 2
    write_delivery(tmp_path / "inbox", tip=["b"], review=["late"])
    with pytest.raises(
        DeliveryError, match=r"\['review.json', 'tip.json'\] are new, gone or"
    ):
        read_delivery(store, inbox_dir, "april")
    assert read_delivery(store, inbox_dir, "may").count() == 3


def test_skip_copies_skips_duplicate_files_with_different_names(store, tmp_path):
    def load_and_get_statuses(folder, skip_copies=True):
        report_df = manifest_load.load_deliveries(
            {folder[-3:]: folder}, store, False, skip_copies
        )
        return {
            row.file_name[:-5]: (row.status, row.rows_added)
            for row in report_df.collect()
        }

    load_and_get_statuses(write_delivery(tmp_path / "apr", tip="ab", tip0=""))
    may_dir = write_delivery(
        tmp_path / "may", tip="ab", tip0="", tip1="ba", tip2="ba", review="ab"
    )
    duplicate_files = dict.fromkeys(["tip", "tip2"], ("copy", 0))
    new_files = {"tip0": ("loaded", 0), "tip1": ("loaded", 2), "review": ("loaded", 2)}
    assert load_and_get_statuses(may_dir) == duplicate_files | new_files
    assert load_and_get_statuses(may_dir) == duplicate_files | dict.fromkeys(
        new_files, ("already_loaded", 0)
    )
    assert store.read("tip").count() == 4
    assert load_and_get_statuses(may_dir, skip_copies=False)["tip"] == ("loaded", 2)
