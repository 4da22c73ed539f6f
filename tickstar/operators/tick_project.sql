-- The ten tick columns of every row.
SELECT Comm, Contract_Type, Mth_Code, Year, Strike, Trade_Date, Log_Time, Price, Msg_Code, Volume FROM ticks
