"""Compiles the Java functions into the JAR that ships with the package.

Run ``python -m terralap.functions`` after changing a Java file. The only requirement is JDK 17
or later, since JTS is bundled with Spark.
"""

from __future__ import annotations

import hashlib
import subprocess
import tempfile
import zipfile
from pathlib import Path

from pyspark.find_spark_home import _find_spark_home

SOURCES = Path(__file__).with_name("java")
JAR = Path(__file__).with_name("terralap-functions.jar")


def source_digest(source_dir: Path) -> bytes:
    """Return the SHA-256 hex digest of the Java files under a directory."""
    content = b"".join(path.read_bytes() for path in sorted(source_dir.rglob("*.java")))
    return hashlib.sha256(content).hexdigest().encode()


def is_jar_up_to_date(source_dir: Path = SOURCES, jar: Path = JAR) -> bool:
    """Return whether the JAR was built from the current sources."""
    if not jar.exists():
        return False
    with zipfile.ZipFile(jar) as archive:
        return archive.comment == source_digest(source_dir)


def build_jar(source_dir: Path = SOURCES, jar: Path = JAR) -> Path:
    """Compile the sources against Spark's bundled JARs. The build is reproducible."""
    class_path = Path(_find_spark_home()) / "jars" / "*"
    with tempfile.TemporaryDirectory(dir=jar.parent) as classes_dir:
        options = [
            "--release",
            "17",
            "-proc:none",
            "-cp",
            str(class_path),
            "-d",
            classes_dir,
        ]
        subprocess.run(
            ["javac", *options, *map(str, source_dir.rglob("*.java"))], check=True
        )
        with zipfile.ZipFile(jar, "w") as archive:
            archive.comment = source_digest(source_dir)
            for path in sorted(Path(classes_dir).rglob("*.class")):
                entry = zipfile.ZipInfo(path.relative_to(classes_dir).as_posix())
                archive.writestr(entry, path.read_bytes(), zipfile.ZIP_DEFLATED)
    return jar
