"""The warehouse build, the analyses and the scheduled jobs."""
