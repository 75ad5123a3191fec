SELECT date_sk, day, year, quarter, month,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro',
        'Dezembro'][month] AS month_name
FROM dim_calendar
