"""Writers for reports, error tables and incrementally updated stores."""
