"""The ten standard analyses and the job that publishes them as CSV reports."""
