SELECT * FROM stops WHERE starts_with(stop_name, 'MILL / ')
