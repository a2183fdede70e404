"""Business parameters shared by all jobs."""

from dataclasses import dataclass
from datetime import UTC, datetime


@dataclass(frozen=True)
class FocalBank:
    """The lender whose portfolio is analysed.

    A creditor matches this bank if its company number is in ``ids`` or its name contains
    ``name_pattern`` as a case-insensitive literal. ``label`` is the bank's name in segment labels.
    """

    ids: tuple[str, ...]
    name_pattern: str
    label: str


# The company numbers under which DNB holds liens, and the substring that identifies it in creditor names.
DNB = FocalBank(
    ids=("984851006", "816521432", "920953743", "858043042", "985621551", "914782007"),
    name_pattern="dnb",
    label="DNB",
)


@dataclass(frozen=True)
class Settings:
    """Configuration of the years, files and lender that the tables cover.

    Attributes:
        catch_years: the year partitions to read and the catch years to include.
        accounts_years: the years of annual accounts to include.
        report_year: the portfolio reporting year, which is compared with the prior year.
        age_year: the reference year for vessel ages.
        ledger_files: the lookback window for recent events, as a number of daily files.
        static_report_files: how many of the largest AIS static-report files are used to map call signs to MMSIs.
        focal_bank: the lender whose portfolio is analysed.
    """

    catch_years: range = range(2020, 2026)
    accounts_years: range = range(2020, 2025)
    report_year: int = 2024
    age_year: int = 2026
    ledger_files: int = 60
    static_report_files: int = 5
    focal_bank: FocalBank = DNB

    def __post_init__(self) -> None:
        for years in (self.catch_years, self.accounts_years):
            if not years or years.step != 1:
                raise ValueError(f"expected one or more consecutive years, got {years}")
        if min(self.ledger_files, self.static_report_files) < 1:
            raise ValueError(
                "at least one ledger file and one static-report file must be read"
            )


DEFAULTS = Settings()

# The run time that corresponds to the default years. Scheduled jobs and the CLI pass their own.
DEFAULT_RUN_TIME = datetime(2026, 2, 28, 8, tzinfo=UTC)
