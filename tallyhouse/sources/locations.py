"""Resolve a job's input location from a local override or a bucket."""

from pathlib import Path

# Default signing region for requests to an S3-compatible service.
DEFAULT_REGION = "us-east-1"


def resolve_bucket_uri(bucket: str) -> str:
    """Convert a bare bucket name to an S3A URI, or strip trailing slashes from a URI or path."""
    return bucket.rstrip("/") if "/" in bucket else f"s3a://{bucket}"


def resolve_input_uri(
    local_path: str | None, bucket: str | None, key: str | None
) -> str:
    """Return the URI to scan. Objects are read in place, never downloaded.

    A local override takes precedence and must exist, so a typo cannot fall back to live data.
    """
    if local_path:
        override = Path(local_path).expanduser().absolute()
        if not override.exists():
            raise FileNotFoundError(f"The local input does not exist: {override}")
        return f"file://{override}"
    if not (bucket and key):
        raise ValueError("Name a local input, or both a bucket and a key.")
    return f"{resolve_bucket_uri(bucket)}/{key.lstrip('/')}"


def build_object_store_conf(
    endpoint: str | None, region: str | None = None
) -> dict[str, str]:
    """Build Spark config for an S3-compatible service. Credentials come from Hadoop's providers."""
    if not endpoint:
        return {"spark.hadoop.fs.s3a.endpoint.region": region} if region else {}
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.endpoint.region": region or DEFAULT_REGION,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
