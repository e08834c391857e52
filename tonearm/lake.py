"""Standard data lake layout under a root folder or URI."""

from dataclasses import dataclass, fields

from tonearm.storage.files import join


@dataclass(frozen=True)
class Lake:
    """Storage path for each layer. Jobs accept paths directly, so custom layouts also work."""

    bronze: str
    quarantine: str
    repaired: str
    silver: str
    gold: str
    models: str
    serving: str
    live: str
    checkpoints: str

    @classmethod
    def at(cls, root: str) -> "Lake":
        """Create a layout with each layer at `<root>/<layer>`."""
        return cls(**{layer.name: join(root, layer.name) for layer in fields(cls)})
