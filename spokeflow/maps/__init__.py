"""Map layers and dashboard queries over indexed documents."""
