"""Tests that all storage backends behave consistently and that credentials do not leak."""

import bz2
import gzip
import pickle
import sys
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyarrow import fs

from filedrop import Tree, Trees, authorise_bucket
from filedrop.operators.tasks import ConnectionCache
from filedrop.storage import Entry, read_chunks, s3, split_file_uri
from filedrop.storage.codecs import DECOMPRESS_CHUNK_BYTES, decompress_chunks
from filedrop.storage.credentials import secret
from tests import fake_ssh
from tests.fake_buckets import Bucket, FakeS3Client
from tests.support import read_tree_files

# All credentials and keys in this module are dummy test values.
USER = "test-user"
PASSWORD = "test-password"
KEY = "RSAKey\\nnot a real key"


@pytest.fixture
def ssh(monkeypatch):
    monkeypatch.setitem(sys.modules, "paramiko", fake_ssh)
    monkeypatch.setattr(fake_ssh, "logins", [])
    monkeypatch.setenv("FILEDROP_FILES_EXAMPLE_USERNAME", USER)
    monkeypatch.setenv("FILEDROP_FILES_EXAMPLE_PASSWORD", PASSWORD)
    return fake_ssh


@pytest.fixture(params=["file://", f"sftp://{fake_ssh.KNOWN_HOST}", "s3a://", "gs://"])
def tree(request, tmp_path, tmp_path_factory, ssh, monkeypatch):
    for fs_class_name in ("S3FileSystem", "GcsFileSystem"):
        monkeypatch.setattr(fs, fs_class_name, lambda **_: fs.LocalFileSystem())
    client = FakeS3Client(tmp_path_factory.mktemp("uploads"))
    monkeypatch.setitem(
        sys.modules, "boto3", SimpleNamespace(client=lambda *_, **__: client)
    )
    return Tree(f"{request.param}{tmp_path}").new_working_tree("test")


def put(storage, path: str, content: bytes) -> None:
    with storage.publish(path) as out:
        out.write(content)


def test_publish_creates_parent_folders_overwrites_and_writes_raw_bytes(tree):
    with tree.connect() as storage:
        put(storage, "a/b/c/x.gz", b"first")
        put(storage, "a/b/c/x.gz", b"second")
        with storage.open("a/b/c/x.gz") as stream:
            stream.seek(3)
            assert b"".join(read_chunks(stream)) == b"ond"
    assert read_tree_files(tree) == {"a/b/c/x.gz": b"second"}


def test_partial_file_is_never_visible_at_final_path(tree):
    with tree.connect() as storage, pytest.raises(KeyboardInterrupt), storage.publish(
        "x"
    ) as out:
        out.write(b"half")
        assert storage.stat("x") is None
        raise KeyboardInterrupt
    assert not read_tree_files(tree)


def test_retry_cleans_up_own_partial_file_but_not_another_runs(tree):
    with tree.connect() as storage, Tree(tree.uri).connect() as other_run_storage:
        # On S3, a failed attempt leaves an invisible incomplete upload instead of a partial file.
        for owner in (
            (other_run_storage,)
            if tree.scheme == "s3a"
            else (storage, other_run_storage)
        ):
            owner.create(owner.partial_name("x", "0")).close()
        put(storage, "x", b"whole")
        assert read_tree_files(tree) == {
            "x": b"whole",
            other_run_storage.partial_name("x", "0"): b"",
        }


def test_stat_and_list_operations(tree):
    with tree.connect() as storage:
        put(storage, "d/_f", b"abc")
        storage.make_folders("d/empty")
        assert sorted(entry[:3] for entry in storage.entries("d")) == [
            ("_f", False, 3),
            ("empty", True, 0),
        ]
        assert (storage.stat("d"), storage.stat("d/_f/x"), storage.stat("e")) == (
            Entry("d", True),
            None,
            None,
        )
        assert storage.lies_under_file("d/_f/x/y") and not storage.lies_under_file(
            "d/new/y"
        )
        assert storage.is_empty("d/empty") and not storage.is_empty("d")


def test_rename_and_remove_operations(tree, tmp_path):
    with tree.connect() as storage:
        put(storage, "a/f", b"1")
        storage.rename("a/f", "b/c/g")
        assert read_tree_files(tree) == {"b/c/g": b"1"}
        assert [storage.remove_if_empty(folder) for folder in ("a", "a", "b")] == [
            True,
            True,
            False,
        ]
        storage.remove_file("b/c/g")
        storage.remove_file("b/c/g")
        put(storage, "b/c/h", b"2")
        storage.discard()
    assert not list(tmp_path.iterdir())


def test_removal_is_denied_outside_working_tree(tmp_path):
    (tmp_path / "sub").mkdir()
    with Tree(str(tmp_path)).subtree("sub").connect() as storage:
        for operation in (
            lambda: storage.remove_file("f"),
            lambda: storage.remove_if_empty(""),
            storage.discard,
        ):
            with pytest.raises(PermissionError):
                operation()
    assert (tmp_path / "sub").is_dir()


def test_sftp_defaults_to_port_22_and_password_auth(ssh, monkeypatch):
    Tree("sftp://files.example/").connect().close()
    monkeypatch.setenv("FILEDROP_FILES_EXAMPLE_PRIVATE_KEY", KEY)
    Tree("sftp://files.example:2222/").connect().close()
    password_login, key_login = ssh.logins
    assert (
        password_login["port"],
        password_login["username"],
        password_login["password"],
    ) == (22, USER, PASSWORD)
    assert (
        key_login["port"] == 2222
        and isinstance(key_login["pkey"], ssh.RSAKey)
        and "password" not in key_login
    )


def test_connection_cache_reuses_reconnects_and_does_not_retry_rejected_host(ssh):
    with ConnectionCache(
        Trees({1: "sftp://files.example/", 2: "sftp://stranger.example/"})
    ) as connections:
        assert connections["1"] is connections["1"]
        connections["1"].close()
        reopened_connection = connections["1"]
        for _ in range(3):
            with pytest.raises(ConnectionError, match="known_hosts"):
                connections["2"]
    assert [login["host"] for login in ssh.logins] == [
        "files.example",
        "files.example",
        "stranger.example",
    ]
    assert not reopened_connection.connected


def test_secrets_do_not_leak_into_pickled_tree_or_error_message(ssh):
    tree = Tree("sftp://files.example/")
    tree.connect().close()
    assert PASSWORD.encode() not in pickle.dumps(tree)
    with pytest.raises(ValueError) as exc_info:
        Tree(f"sftp://{USER}:{PASSWORD}@files.example/")
    assert PASSWORD not in str(exc_info.value)


def test_reads_secrets_from_mounted_files(tmp_path, monkeypatch):
    (tmp_path / "partner").mkdir()
    (tmp_path / "partner" / "password").write_text(f"{PASSWORD}\n")
    monkeypatch.setenv("FILEDROP_SECRETS_DIR", str(tmp_path))
    assert (secret("partner", "password"), secret("partner", "username")) == (
        PASSWORD,
        None,
    )


def test_bucket_credentials_are_set_in_hadoop_conf_but_not_sql_conf(spark, monkeypatch):
    bucket = Tree("s3a://test-bucket/")
    conf_key = "fs.s3a.bucket.test-bucket.secret.key"
    monkeypatch.setenv("FILEDROP_TEST_BUCKET_ACCESS_KEY", USER)
    with pytest.raises(LookupError, match="secret_key"):
        authorise_bucket(spark, bucket)
    monkeypatch.setenv("FILEDROP_TEST_BUCKET_SECRET_KEY", PASSWORD)
    authorise_bucket(spark, bucket)
    assert spark.sparkContext._jsc.hadoopConfiguration().get(conf_key) == PASSWORD
    assert PASSWORD not in spark.conf.getAll.values()


def test_uris_are_parsed_literally():
    folder, name = split_file_uri("s3a://bucket/a b/x%20#?.csv")
    assert (folder.uri, name) == ("s3a://bucket/a b", "x%20#?.csv")
    assert Tree("file:/data/").uri == Tree("/data").uri == "file:///data"
    with pytest.raises(ValueError, match="unsupported scheme"):
        Tree("ftp://files.example/")


def test_endpoints_table_provides_uris_and_connection_limits(table):
    schema = (
        "endpoint_id BIGINT, scheme STRING, host STRING, port INT, max_connections INT"
    )
    trees = Trees.of_endpoints(
        table(schema, (1, "sftp", "a.example", 2222, 3), (2, "gs", "b", 9, None))
    )
    assert (trees["1"].uri, trees["2"].uri, trees.connection_limits) == (
        "sftp://a.example:2222/",
        "gs://b/",
        {"1": 3},
    )


def test_loads_only_endpoints_used_by_job(spark, table):
    endpoints = spark.range(20_000).selectExpr(
        "id endpoint_id", "'gs' scheme", "'b' host", "int(NULL) max_connections"
    )
    assert list(
        Trees.of_endpoints(
            endpoints, used_by=table("endpoint_id BIGINT", (7,), (7,))
        ).named
    ) == ["7"]


def test_s3_uploads_and_renames_large_objects_and_aborts_failed_uploads(
    tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(s3, "PART_BYTES", 500)
    folder = tmp_path_factory.mktemp("bucket")
    client = FakeS3Client(tmp_path_factory.mktemp("uploads"))
    with Bucket(folder, client).connect() as storage:
        with storage.publish("x") as out:
            out.writelines([b"1" * 300] * 20)
        with pytest.raises(KeyboardInterrupt), storage.publish("x") as out:
            out.writelines([b"2" * 300] * 20)
            raise KeyboardInterrupt
        with pytest.raises(OSError, match="EntityTooLarge"):
            put(storage, "x", b"3" * 2000)
        storage.rename("x", "y")
    assert read_tree_files(folder) == {"y": b"1" * 6000} and not list(
        client.uploads.iterdir()
    )


def test_gcs_uses_configured_service_account_and_refreshes_token(tmp_path, monkeypatch):
    account = SimpleNamespace(valid=False, token=0, expiry=datetime(2030, 1, 1))
    logins = []
    account.refresh = lambda _: vars(account).update(
        valid=True, token=account.token + 1
    )
    credentials_stub = SimpleNamespace(
        from_service_account_info=lambda info, scopes: logins.append(info) or account
    )
    monkeypatch.setitem(
        sys.modules,
        "google.oauth2.service_account",
        SimpleNamespace(Credentials=credentials_stub),
    )
    monkeypatch.setitem(
        sys.modules, "google.auth.transport.requests", SimpleNamespace(Request=object)
    )
    monkeypatch.setattr(
        fs,
        "GcsFileSystem",
        lambda **kwargs: logins.append(kwargs) or fs.LocalFileSystem(),
    )
    monkeypatch.setenv("FILEDROP_PARTNER_PRIVATE_KEY", KEY)
    with Tree(f"gs://{tmp_path}", credentials="partner").connect() as storage:
        put(storage, "x", b"1")
        account.valid = False
        assert storage.stat("x").size == 1
    assert logins[0]["private_key"] == KEY.replace("\\n", "\n")
    assert [login["access_token"] for login in logins[1:]] == [1, 2]


@pytest.mark.parametrize(
    ("codec", "pack"), [("gzip", gzip.compress), ("bzip2", bz2.compress)]
)
def test_highly_compressed_data_decompresses_in_bounded_chunks(codec, pack):
    members = [
        bytes(3 * DECOMPRESS_CHUNK_BYTES),
        b"between",
        b"x" * (2 * DECOMPRESS_CHUNK_BYTES + 1),
    ]
    chunks = list(decompress_chunks([b"".join(map(pack, members))], codec))
    assert (
        b"".join(chunks) == b"".join(members)
        and max(map(len, chunks)) == DECOMPRESS_CHUNK_BYTES
    )
