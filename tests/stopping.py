"""Fault injection: interrupt a job after its data is written but before it is published."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from marketlens.sources.folders import Folder


@contextmanager
def stopped_before_publishing(name: str) -> Iterator[None]:
    """Inject a failure just before the named table or stage is published; assert the block raises it."""
    original_publish = Folder.publish_text

    def publish_or_raise(folder: Folder, file: str, text: str) -> None:
        if name in folder.path.split("/")[-2:]:
            raise InterruptedError("stopped by the test")
        original_publish(folder, file, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_raise)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
