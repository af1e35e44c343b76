"""Rating histories as validity intervals, resampled time series and rankings."""
