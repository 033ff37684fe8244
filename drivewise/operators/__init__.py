"""DataFrame-in, DataFrame-out operators over the drive-day panel."""
