"""Configure Spark's built-in readers and writers with the same bucket credentials that tasks use.

This library's operators do not need this. It is for ``spark.read`` and ``df.write`` on
``s3a://`` and ``gs://`` paths when the cluster is not already configured for the bucket.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from filedrop.storage.credentials import private_key, secret
from filedrop.storage.tree import Tree

# Hadoop connector config keys, mapped to the credential field that supplies each value.
_CREDENTIAL_SETTINGS = {
    "s3a": {
        "fs.s3a.bucket.{bucket}.access.key": "access_key",
        "fs.s3a.bucket.{bucket}.secret.key": "secret_key",
    },
    "gs": {
        "fs.gs.project.id": "project_id",
        "fs.gs.auth.service.account.email": "client_email",
        "fs.gs.auth.service.account.private.key": "private_key",
        "fs.gs.auth.service.account.private.key.id": "private_key_id",
    },
}

# Settings that enable key-based authentication for each connector.
_AUTH_SETTINGS = {
    "s3a": {
        "fs.s3a.bucket.{bucket}.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
    },
    "gs": {"google.cloud.auth.service.account.enable": "true"},
}


def authorise_bucket(spark: SparkSession, bucket: Tree) -> None:
    """Set a bucket's credentials in the Hadoop configuration, which is not exposed in SQL or query plans.

    S3 keys are scoped to the bucket. The GCS connector uses one service account for all buckets.
    """
    if bucket.scheme not in _CREDENTIAL_SETTINGS:
        raise ValueError(f"{bucket.uri} is neither an s3a:// nor a gs:// bucket")
    settings = dict(_AUTH_SETTINGS[bucket.scheme])
    for conf_key, field in _CREDENTIAL_SETTINGS[bucket.scheme].items():
        value = (
            private_key(bucket.credentials)
            if field == "private_key"
            else secret(bucket.credentials, field)
        )
        if not value:
            raise LookupError(f"the credentials {bucket.credentials} have no {field}")
        settings[conf_key] = value
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for conf_key, value in settings.items():
        hadoop_conf.set(conf_key.format(bucket=bucket.host), value)
