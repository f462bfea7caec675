"""Shared views over the input tables, used as the starting point for queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from ledgerloom.operators import histories, report, searches, statements
from ledgerloom.operators.exports import Exports
from ledgerloom.plans.staging import materialize
from ledgerloom.sources.tables import Tables

# Base directory for resolving the relative paths in `manifest_lines`.
MANIFEST_FOLDER = "/books/history"


class Books(Tables):
    """A directory of input tables, with the preprocessing steps shared by the jobs."""

    def manifest(self) -> DataFrame:
        """Return each manifest line joined to the file it references."""
        paths = report.manifest_paths(self["manifest_lines"], MANIFEST_FOLDER)
        return report.find_listed_files(paths, self["balance_files"])

    def history(self) -> DataFrame:
        """Return the valid balance rows, parsed into typed columns."""
        return histories.balance_history(self["balance_rows"])

    def latest_rows(self) -> DataFrame:
        """Return the latest valid row for each balance file."""
        return histories.latest_rows(self.history())

    def report_entries(self) -> DataFrame:
        """Return each manifest line joined to its file's latest balance."""
        return report.listed_rows(self.manifest(), self.latest_rows())

    def exports(self) -> Exports:
        """Return all exports with their resolved layouts."""
        return Exports(self["export_files"], self["export_lines"], self["sidecars"])

    def normalize(self, df: DataFrame) -> DataFrame:
        """Add the match key to `df`, using this dataset's stop words."""
        return statements.normalize(df, self.stop_words)

    def usable_statements(self) -> DataFrame:
        """Return the statements that are valid for comparison."""
        return statements.usable_statements(self["statement_files"])

    def prepared(self) -> DataFrame:
        """Return the normalised rows of all usable statements."""
        return self._prepare(self.usable_statements())

    def statement_keys(self) -> DataFrame:
        """Return the materialized key sets of all usable statements."""
        return materialize(statements.key_sets(self.prepared()))

    @cached_property
    def candidates(self) -> DataFrame:
        """Searches joined to the statements that match their glob patterns."""
        return searches.list_candidates(
            self["overlap_searches"], self["statement_files"]
        )

    def comparisons(self) -> DataFrame:
        """Return the probe-candidate pairs in which both statements are usable."""
        return searches.comparisons(self.candidates)

    def searched_rows(self) -> DataFrame:
        """Return the normalised rows of the statements used by at least one search."""
        return self._prepare(searches.searched_statements(self.candidates))

    def _prepare(self, files_df: DataFrame) -> DataFrame:
        return statements.prepare_transactions(
            files_df, self["statement_rows"], self.stop_words
        )
