"""Folder layout and state tracking for crawl runs.

::

    state/run-00000002.interrupted   marker created when a run starts
    state/run-00000002.finished      marker created once its export is published
    current/output/                  worker output files
    current/todo_urls/               pending search URLs, per worker
    current/done_urls/, done_makers/
    queued/run-00000003/             product page URLs queued for that run's to-do lists
    backup/before-run-00000002/      contents of current/ when that run started
    snapshot/                        raw records from the last refresh
    csv/                             timestamped exports
"""

from shelfwright.storage import Folder


class RunState:
    """Tracks numbered runs; a started run counts as interrupted until it is marked finished."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @property
    def run(self) -> str:
        """The name of the active run, or of the next one if none is active."""
        finished_markers = [
            name for name in self.folder.names("run-") if name.endswith(".finished")
        ]
        last_run_no = (
            int(finished_markers[-1].removeprefix("run-").removesuffix(".finished"))
            if finished_markers
            else 0
        )
        return f"run-{last_run_no + 1:08d}"

    @property
    def next_run(self) -> str:
        """The name of the run after :attr:`run`."""
        return f"run-{int(self.run.removeprefix('run-')) + 1:08d}"

    def is_interrupted(self) -> bool:
        """Return whether a run has started but not finished."""
        return (self.folder / f"{self.run}.interrupted").exists()

    def mark_interrupted(self) -> None:
        """Mark the run as in progress so that it resumes after an interruption."""
        (self.folder / f"{self.run}.interrupted").create()

    def mark_finished(self) -> None:
        """Mark the run as complete so that the next start begins a new run."""
        (self.folder / f"{self.run}.finished").create()


class RunFolder:
    """The storage locations of a crawl under one root folder."""

    def __init__(self, root: Folder):
        self.root = root
        self.state = RunState(root / "state")
        self.current = root / "current"
        self.output = self.current / "output"
        self.todo_urls = self.current / "todo_urls"
        self.done_urls = self.current / "done_urls"
        self.done_makers = self.current / "done_makers"
        self.snapshot = root / "snapshot"

    @property
    def backup(self) -> Folder:
        """The folder where the active run backs up the previous run's files."""
        return self.root / "backup" / f"before-{self.state.run}"

    @property
    def next_todo_urls(self) -> Folder:
        """The folder where the active run queues URLs for the next run."""
        return self.root / "queued" / self.state.next_run

    def begin(self) -> bool:
        """Resume an interrupted run or start a new one; return ``True`` if resumed.

        A new run backs up and clears the worker output and lists with a single rename, regardless
        of their size. Its to-do lists are seeded with the URLs queued by the previous run.
        """
        resumed = self.state.is_interrupted()
        if not resumed:
            if self.current.exists():
                self.current.move_to(self.backup)
            self.state.mark_interrupted()
        if (queued := self.root / "queued" / self.state.run).exists():
            queued.move_to(self.todo_urls / "queued")
        return resumed
