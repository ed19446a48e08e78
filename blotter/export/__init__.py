"""Jobs that publish incidents with their labels, as daily XML documents or as a flat table."""
