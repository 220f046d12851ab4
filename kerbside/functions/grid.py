"""Latitude/longitude grids that bin positions into cells for aggregations and joins."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor


@dataclass(frozen=True)
class Grid:
    """A grid with the given number of cells per degree."""

    rows_per_degree: int
    columns_per_degree: int

    @property
    def row_stride(self) -> int:
        """The cell ID offset between adjacent rows, large enough to leave a gap between their ID ranges."""
        return 400 * self.columns_per_degree

    def y(self, lat: str = "vehicle_lat") -> Column:
        """Return the grid row index for a latitude."""
        return floor(col(lat) * self.rows_per_degree).cast("int")

    def x(self, lon: str = "vehicle_lon") -> Column:
        """Return the grid column index for a longitude."""
        return floor(col(lon) * self.columns_per_degree).cast("int")

    def cell(self, lat: str = "vehicle_lat", lon: str = "vehicle_lon") -> Column:
        """Return a unique cell ID that sorts in row-major order."""
        return self.y(lat).cast("long") * self.row_stride + self.x(lon)


# At British latitudes, cells measure about 550 by 650 metres and 220 by 260 metres respectively.
STREET_GRID = Grid(200, 100)
STOP_GRID = Grid(500, 250)
