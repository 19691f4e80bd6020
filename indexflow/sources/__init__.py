"""Where rows come from: indexes, plain files and streams."""
