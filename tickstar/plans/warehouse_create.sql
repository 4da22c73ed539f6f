-- Declared columns of the eight warehouse tables.
SELECT * FROM (VALUES
 ('Dim_Month', 1, 'Month_Key', 'int'), ('Dim_Month', 2, 'MonthCode', 'string'), ('Dim_Month', 3, 'Month', 'int'), ('Dim_Month', 4, 'MonthName', 'string'),
 ('Dim_Year', 1, 'Year_Key', 'int'), ('Dim_Year', 2, 'Year', 'int'),
 ('Dim_ContractType', 1, 'ContractType_Key', 'string'), ('Dim_ContractType', 2, 'ContractType', 'string'),
 ('Dim_Date', 1, 'Date_Key', 'int'), ('Dim_Date', 2, 'FullDate', 'date'), ('Dim_Date', 3, 'DayOfWeek', 'string'), ('Dim_Date', 4, 'CalendarQuarter', 'string'),
 ('Dim_Action', 1, 'Action_Key', 'string'), ('Dim_Action', 2, 'Action', 'string'),
 ('Dim_Time', 1, 'Time_Key', 'int'), ('Dim_Time', 2, 'FullTime', 'string'), ('Dim_Time', 3, 'Hour', 'int'), ('Dim_Time', 4, 'Minute', 'int'), ('Dim_Time', 5, 'Second', 'int'),
 ('Dim_Commodity', 1, 'Commodity_Key', 'int'), ('Dim_Commodity', 2, 'CommodityCode', 'string'),
 ('Fact_DerivatiesTrading', 1, 'IdTransaction', 'bigint'), ('Fact_DerivatiesTrading', 2, 'CommodityId', 'int'),
 ('Fact_DerivatiesTrading', 3, 'MonthId', 'int'), ('Fact_DerivatiesTrading', 4, 'YearId', 'int'),
 ('Fact_DerivatiesTrading', 5, 'DateId', 'int'), ('Fact_DerivatiesTrading', 6, 'LogTimeId', 'int'),
 ('Fact_DerivatiesTrading', 7, 'ActionId', 'string'), ('Fact_DerivatiesTrading', 8, 'ContractTypeId', 'string'),
 ('Fact_DerivatiesTrading', 9, 'StrikePrice', 'double'), ('Fact_DerivatiesTrading', 10, 'Price', 'double'),
 ('Fact_DerivatiesTrading', 11, 'Volume', 'int'), ('Fact_DerivatiesTrading', 12, 'SourceLine', 'bigint'),
 ('Fact_DerivatiesTrading', 13, 'BatchId', 'string')
) AS t(table_name, position, column_name, data_type)
