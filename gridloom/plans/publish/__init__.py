"""Jobs that publish to the result store and export report documents."""
