"""Models, data tests, analyses, reports and chart data as DataFrame functions."""
