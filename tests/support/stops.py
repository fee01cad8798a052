"""Fault injection for failing a job immediately before or after a write is committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from chalkline.sources.folders import Folder

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after(writes: int, published: bool = False) -> Iterator[None]:
    """Allow `writes` successful writes, fail the next, and assert that the error propagates."""
    original_publish = Folder.publish_text
    allowed_writes = iter(range(writes))

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = next(allowed_writes, None) is None
        if published or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield
