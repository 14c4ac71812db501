SELECT * EXCLUDE (dialect) FROM export_listens WHERE dialect = 'quoted'
