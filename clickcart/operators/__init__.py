"""Table transforms, analyses, estimates and data checks over the shop tables."""
