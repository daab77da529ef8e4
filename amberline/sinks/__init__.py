"""Report and table writers that are safe against reruns and interrupted jobs."""
