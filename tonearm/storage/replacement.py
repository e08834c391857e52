"""Replace a plain Parquet directory at a fixed path, for readers that are not version-aware.

New data is written to a staging directory, so a failed write leaves the target unchanged. Two
renames then swap it into place. The old data is retained under `_previous` for rollback.
"""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tonearm.storage.files import Files, join


@dataclass(frozen=True)
class Replacement:
    """A staged replacement for the directory `name` under `parent`."""

    files: Files
    parent: str
    name: str
    label: str

    @classmethod
    def stage(cls, df: DataFrame, parent: str, name: str) -> "Replacement":
        label = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(join(parent, "_staged", label))
        return cls(Files(df.sparkSession), parent, name, label)

    def switch(self) -> None:
        """Swap in the staged data. The path is missing between renames but never mixes versions."""
        path = join(self.parent, self.name)
        if self.files.exists(path):
            self.files.move(path, join(self.parent, "_previous", self.label))
        self.files.move(join(self.parent, "_staged", self.label), path)
