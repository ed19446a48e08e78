"""Sources and sinks: table directories, the incident store, XML files and a relational database."""
